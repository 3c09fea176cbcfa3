"""Pipeline stages on documents whose columns have the names the operators use. All texts are made up for the test."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, score string, tokens string, domain string, _domain string, predicted string, epoch string"


def test_filters_keep_the_documents_own_columns(spark, tmp_path):
    texts = ["a plain and friendly text number %d about the garden" % i for i in range(30)] + [None, "", *["the same words again and again in one line"] * 2]
    rows = [(i, text, "en", "src1", "own score", "own tokens", "own domain", "x", "y", "z") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.mixed_to_weights):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = [tuple(r) for r in kept.collect()]
        assert len(found) > 20 and set(found) <= set(rows)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
