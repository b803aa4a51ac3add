"""The pipeline's stages on small documents with repeated and missing ids, repeated rows and clashing column names."""

import os

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, row_id int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "Which of the seven lamps in the harbour was lit first on that evening?")],
                          "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", 7) for i, t in rows], COLUMNS)


def kept(frame):
    assert frame.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


def test_one_of_each_group_stays(spark, folder):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "quite another text"), (3, "a b c d"), (None, "a b c d"), (4, None), (5, "")]
    assert kept(pipeline.drop_near_duplicates(spark, documents(spark, rows), folder)) == sorted(
        [rows[0], rows[2], rows[3], rows[4], rows[5]], key=str)


def test_leaks_go_by_row(spark, folder):
    leak = "So: which of the seven lamps in the harbour was lit first on that evening? Nobody knew."
    rows = [(1, leak), (2, "clean"), (2, leak), (None, leak), (None, "clean too"), (3, None)]
    assert kept(pipeline.drop_benchmark_leaks(spark, documents(spark, rows), folder)) == sorted(
        [rows[1], rows[4], rows[5]], key=str)


# The passwords are made up for the test.
def test_credentials_are_replaced_once_per_row(spark, folder):
    rows = [(1, "password=hunter22 ok"), (1, "password=hunter22 ok"), (1, "clean"), (None, "see token: abcdefgh"), (2, None)]
    frame = pipeline.redact_credentials(spark, documents(spark, rows), folder)
    assert kept(frame) == sorted([(1, "[REDACTED] ok"), (1, "[REDACTED] ok"), (1, "clean"), (None, "see [REDACTED]"), (2, None)],
                                 key=str)
    assert {r["n_chars"] for r in frame.where("doc_id = 1").collect()} == {13, 5}


@pytest.mark.parametrize("stage", [s for n, s in pipeline.STAGES if n not in ("toxicity", "packing")])
def test_empty_documents(spark, folder, stage):
    assert stage(spark, documents(spark, [(1, "a")]).limit(0), folder).count() == 0
