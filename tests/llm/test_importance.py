"""Importance resampling against a plain version, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from ladderflow.llm import importance

SCHEMA = "doc_id long, text string, score string"
TARGET = "What is the boiling point of water? Ünder pressure, 100 degrees"


def _features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(rows: list[tuple], target: list[str | None], percent: int) -> dict[int, tuple]:
    corpus = Counter(b for row in rows for b in _features(row[1]))
    wanted = Counter(b for text in target for b in _features(text))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    out, eligible = {}, []
    for doc, text, _ in rows:
        found = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = (len(found), weight, score)
        if len(found) >= 20 + 19 + 18:  # twenty words
            eligible.append((-score, doc))
    drawn = {doc: i + 1 for i, (_, doc) in enumerate(sorted(eligible)[: percent * len(eligible) // 100])}
    return {doc: (*values, drawn.get(doc)) for doc, values in out.items()}


def _rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["Water", "boiling", "pressure", "ünder", "point", "of", "degrees", "100", "x-y", "日本", "don't", "the\tend", "_a_", " b"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " \n", "?!", "a " * 20, "a " * 19, "long text, " * 5000]
    return [(i, text, "its own column") for i, text in enumerate(texts)]


def test_scores_and_ranks_equal_a_plain_version(spark):
    rows, target = _rows(), [TARGET, None, ""]
    items = spark.createDataFrame([(text,) for text in target], "text string")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {row.doc_id: (row.n_features, row.weight, row.score, row["rank"]) for row in importance.importance(docs, items, percent=30).collect()}
    assert got == _expected(rows, target, 30)
    drawn = importance.drawn_documents(docs, items, percent=30)
    assert drawn.columns == docs.columns
    assert {row.doc_id for row in drawn.collect()} == {doc for doc, values in got.items() if values[3]}


def test_texts_longer_than_one_piece_have_the_same_features(monkeypatch):
    text = _rows()[-1][1].encode()
    whole = importance.feature_buckets(text)
    monkeypatch.setattr(importance, "PIECE", 100)
    pieces = importance.feature_buckets(text)
    assert whole[0] == pieces[0] == 10000 and (whole[1] == pieces[1]).all()


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.importance(none, none.select("text")).collect() == []
    docs = spark.createDataFrame([(1, "word " * 30, None)] * 4 + [(None, "word " * 30, None)] * 2, SCHEMA)
    rows = importance.importance(docs, none, percent=50).collect()
    assert sorted((row.doc_id or 0, row["rank"] or 0) for row in rows) == [(0, 0), (0, 0), (1, 0), (1, 0), (1, 1), (1, 2)]
