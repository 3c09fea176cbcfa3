"""The tagger that adds names, addresses and secrets to the fixed forms. All texts, people and secrets are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from tidemark.llm.personal_data import TAGS, find_personal_data, tagged_spans, trained_tagger, word_scores
from tidemark.llm.words import Words


def found_in(text):
    return {(kind, text[a:b]) for kind, a, b in tagged_spans(pa.array([text]), trained_tagger()).get(0, [])}


def best_tags(scores, move):
    """Viterbi's algorithm over one whole text, word by word."""
    best, back = [scores[0][k] + move[0][k] for k in range(len(TAGS))], []
    for row in scores[1:]:
        came = [max(range(len(TAGS)), key=lambda j: best[j] + move[j][k]) for k in range(len(TAGS))]
        best = [best[j] + move[j][k] + row[k] for k, j in enumerate(came)]
        back.append(came)
    tags = [max(range(len(TAGS)), key=lambda k: best[k] + move[k][0])]
    for came in reversed(back):
        tags.append(came[tags[-1]])
    return tags[::-1]


def test_names_addresses_and_plain_letter_secrets_are_found():
    assert ("name", "Laura Kern") in found_in("my name is Laura Kern and I like rain")
    assert ("address", "77 Elm Street") in found_in("he lives at 77 Elm Street in town")
    assert ("secret", "greenapplepie") in found_in("login with password=greenapplepie today")


def test_ordinary_words_are_left_alone():
    assert found_in("DIE GESCHWINDIGKEITSBEGRENZUNGEN GELTEN. Der Wald ist still. Later it rained") == set()
    # The last digit breaks the card's check sum.
    assert found_in("pay with 4539578763621487 at the till") == set()


def test_texts_decode_as_one_long_path_each():
    draw, tagger = random.Random(4), trained_tagger()
    parts = ["my name is", "Laura", "Kern", "the", "river.", "Stones", "password=abcdefgh", "14", "Oak", "Street", "+1", "(415)", "555-0101", "wörter", "10.0.0.1", "="]
    texts = [" ".join(draw.choices(parts, k=size)) for size in (1, 2, 900, 40, 256, 257)] + [None, "", "x"]
    words = Words(pa.array(texts), lower=False)
    scores = word_scores(words, tagger)
    tags = tagger.decode(scores, words.first)
    expected = [tag for a, b in zip(words.first[:-1], words.first[1:]) if b > a for tag in best_tags(scores[a:b].tolist(), tagger.move.tolist())]
    assert np.count_nonzero(tags) > 100
    assert tags.tolist() == expected


def test_spans_are_counted_for_odd_rows(spark):
    text = "my name is Laura Kern , mail laura@mail.example.com"
    rows = [(1, text, 5), (1, text, 5), (2, None, None), (3, "", 1), (None, "river " * 200_000 + text, 1)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_spans long")).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_spans) for r in found) == [(0, 1, 2), (1, 1, 2), (1, 1, 2), (2, 0, 0), (3, 0, 0)]


def test_a_quoted_secret_ends_with_its_quote():
    value = "3f9a7c1be8d24056a1b97e3c5d80f2a64b1c9e07"
    assert ("secret", value) in found_in(f'the token = "{value}"### and more')
