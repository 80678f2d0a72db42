"""Operators that keep all columns, with odd tables made up for these tests, and the whole pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ladderflow.llm import decontamination, jaccard_join, passages, personal_data, quality, secret_scan, substring_dedup
from tests.conftest import data_dir

CLASHING = "doc_id long, text string, source string, n_chars long, kept string, boilerplate string, base string, spans string, _rank string, rank string, doc string, part string"
TEXT = " ".join(f"word{i}" for i in range(80))


def _keeping(items):
    return {
        "quality": quality.clean_documents,
        "near copies": jaccard_join.without_near_copies,
        "benchmark": lambda docs: decontamination.without_benchmark(docs, items),
        "secrets": secret_scan.mask_secrets,
    }


@pytest.mark.parametrize("name", ["quality", "near copies", "benchmark", "secrets"])
def test_all_columns_stay_whatever_their_names(spark, name):
    items = spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
    own = tuple("abcdefgh")
    rows = [(1, TEXT, "site", len(TEXT), *own), (2, None, None, None, *own), (None, TEXT + " end", "site", 1, *own)]
    stage = _keeping(items)[name]
    out = stage(spark.createDataFrame(rows, CLASHING))
    assert out.columns == spark.createDataFrame([], CLASHING).columns
    found = {row.doc_id: tuple(row) for row in out.collect()}
    assert found[1] == rows[0]
    assert stage(spark.createDataFrame([], CLASHING)).collect() == []


def test_reports_on_empty_tables_are_empty(spark):
    docs, items = spark.createDataFrame([], CLASHING), spark.createDataFrame([], "item_id long, text string")
    reports = [
        quality.quality_verdicts, personal_data.personal_data_spans, secret_scan.secret_spans, passages.repeated_passages,
        substring_dedup.remove_repeats, jaccard_join.similar_documents, lambda docs: decontamination.contamination(docs, items),
    ]
    for report in reports:
        assert report(docs).collect() == []


def test_pipeline_keeps_one_clean_copy_and_its_tokens(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["token_ids" if name == "text" else name for name in docs.columns] or set(out.columns) == {*docs.columns, "token_ids"} - {"text"}
    ids = [row.doc_id for row in out.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < docs.count()
    assert out.where("size(token_ids) = 0").count() == 0
