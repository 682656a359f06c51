"""Stages of the corpus pipeline on small tables."""

import numpy as np

import corpus_pipeline
from civicpulse.llm import jobs

LABELS = "doc_id long, quality int, toxic int"
DOCS = "doc_id long, text string, lang string, source string"


def _text(seed):
    return " ".join(np.random.default_rng(seed).choice("sun moon tree river stone bird cloud rain wind leaf".split(), 60))


def test_without_toxic_labels_nothing_is_toxic(spark, workdir):
    docs = spark.createDataFrame([(i, _text(i), "en", "a") for i in range(5)] + [(5, None, "en", "a")], DOCS)
    docs.write.parquet(f"{workdir}/documents.parquet")
    for name, labels in (("none", []), ("null", [(1, 1, None)]), ("elsewhere", [(99, 1, 1)]), ("harmless", [(1, 1, 0)])):
        spark.createDataFrame(labels, LABELS).write.parquet(f"{workdir}/{name}/labels.parquet")
        assert corpus_pipeline.without_toxic(spark, docs, f"{workdir}/{name}").count() == 6
    spark.createDataFrame([], LABELS).write.parquet(f"{workdir}/labels.parquet")
    assert {r["toxic"] for r in jobs.document_toxicity(spark, workdir).collect()} == {False}


def test_one_row_stays_of_each_group_of_copies(spark, workdir):
    rows = [(7, _text(1)), (7, _text(1)), (3, _text(1)), (None, _text(1)), (None, _text(2)), (None, _text(3)), (None, _text(3)), (9, _text(4)), (9, _text(5))]
    docs = spark.createDataFrame([(i, text, "en", "a") for i, text in rows], DOCS)
    kept = corpus_pipeline.without_near_copies(spark, docs, workdir)
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect())) == sorted(
        [(3, _text(1)), (0, _text(2)), (0, _text(3)), (9, _text(4)), (9, _text(5))])


def test_the_mix_takes_every_row_by_its_own_number(spark, workdir):
    # One source alone gets one and a half times its words: each row comes once or twice.
    docs = spark.createDataFrame([(None if i % 2 else 5, f"{i} " + "w " * 20, "en", "a") for i in range(60)], DOCS)
    times = corpus_pipeline.source_mix(spark, docs, workdir).groupBy("text").count().collect()
    assert len(times) == 60 and {r["count"] for r in times} == {1, 2} and sum(r["count"] for r in times) == 90


def test_columns_named_like_the_stages_own_are_kept(spark, workdir):
    docs = spark.createDataFrame([(i, _text(i % 4), "en", "a") for i in range(8)], DOCS).selectExpr(
        "*", "1 AS row_number", "'x' AS Times", "7 AS component", "8 AS copies", "0 AS mix_copies")
    kept = corpus_pipeline.without_near_copies(spark, docs, workdir)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3]
    kept.write.parquet(f"{workdir}/kept")
    mixed = corpus_pipeline.source_mix(spark, spark.read.parquet(f"{workdir}/kept"), workdir)
    assert {(r["row_number"], r["Times"], r["component"], r["copies"]) for r in mixed.collect()} == {(1, "x", 7, 8)}
    assert mixed.columns == kept.columns and set(docs.columns) < set(mixed.columns)
