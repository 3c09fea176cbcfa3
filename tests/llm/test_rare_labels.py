"""Learned operators on rows where one label is rare; all words are made up for the tests."""

import random

from tidemark.llm.language import identify_language, train_language_model
from tidemark.llm.samples import drawn_per_label
from tidemark.llm.toxicity import lexicon_from_labels, score_toxicity


def test_every_label_is_drawn_up_to_its_number(spark):
    rows = [(i, "rare" if i % 1000 == 0 else "common") for i in range(20_000)] + [(None, "common"), (1, None), (0, "rare")]
    drawn, counts = drawn_per_label(spark.createDataFrame(rows, "doc_id long, label string"), "label", 100)
    found = [r["label"] for r in drawn.collect()]
    assert counts == {"rare": 21, "common": 19_980}
    assert found.count("rare") == 20 and 50 < found.count("common") < 150


def test_a_language_of_few_documents_is_still_predicted(spark):
    draw = random.Random(3)
    sounds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ver", "ö"], "rare": ["eq", "xu", "ozz", "ji"]}

    def text(lang):
        return " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(12))

    langs = ["rare" if i % 1000 == 7 else ("aa", "bb")[i % 2] for i in range(20_000)]
    table = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    model = train_language_model(table, each=200)
    unseen = [(i, text(lang), lang) for i, lang in enumerate(["rare", "aa", "bb"] * 20)]
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(spark.createDataFrame(unseen, table.schema), model).collect()}
    assert [found[i] for i, _, _ in unseen] == [lang for _, _, lang in unseen]


def test_short_and_rare_toxic_words_are_learned(spark):
    draw = random.Random(5)
    clean = ["river", "of", "stone", "a", "garden", "in", "paper", "is", "music", "to"]
    rows, labels = [], []
    for i in range(12_000):
        words = draw.choices(clean, k=20)
        if i % 300 == 0:
            words[draw.randrange(20)] = "zog"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 300 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = lexicon_from_labels(documents, spark.createDataFrame(labels, "doc_id long, toxic int"), each=500)
    assert "zog " in lexicon.weights
    tests = spark.createDataFrame([(1, "a river is zog to paper"), (2, "zogging in a garden"), (3, "music is in a garden")], documents.schema)
    assert {r["doc_id"]: r["predicted"] for r in score_toxicity(tests, lexicon).collect()} == {1: 1, 2: 0, 3: 0}
