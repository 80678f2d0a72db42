"""Line removal against a plain version, on small texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from ladderflow.llm import line_dedup

SCHEMA = "doc_id long, text string, part string"
BLANK = " \t\n\x0b\f\r"


def _key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def _plain(rows: list[tuple]) -> dict[int, tuple]:
    holders: dict[str, set] = {}
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(doc)
    out = {}
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(_key(line)) < 10 or min(holders[_key(line)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def _rows() -> list[tuple]:
    rng = random.Random(9)
    lines = [f"{'Ünder' * rng.randint(0, 3)} line number {i}" for i in range(150)] + ["short", "", "日本語日本語日本語", "日本語日本語日本語日"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) for _ in range(120)]
    texts += [None, "", "\n\n", " LINE number 3 \r", "a line of its own", "very long " * 20000, "very long " * 20000 + "\nmore of it"]
    texts += ["accept all cookies\n" + text for text in texts[:60]]
    return [(i * 3 - 50, text, "its own column") for i, text in enumerate(texts)]


def test_lines_equal_a_plain_version(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = lambda: {row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert found() == _plain(rows)
    monkeypatch.setattr(line_dedup, "PART_BYTES", 20_000)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 30)
    assert found() == _plain(rows)


def test_perfect_hash_gives_every_line_a_slot_of_its_own():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1000, 50_000):
        line, mark = rng.integers(0, 1 << 63, size, np.uint64), rng.integers(0, 1 << 32, size, np.uint64)
        line[: size // 4] = line[:1]  # told apart by the mark alone
        levels = line_dedup.perfect_hash(line, mark)
        assert sorted(line_dedup.slots(levels, line, mark)) == list(range(size))
        assert sum(8 * words.nbytes for words in levels) <= 4 * size + 64 * len(levels)


def test_empty_table_missing_ids_and_repeated_rows(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "one and the same line", None)] * 2 + [(4, "one and the same line", None)] * 2 + [(5, "one and the same line", None)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.doc_id or 0, row.n_dropped) for row in got) == [(0, 0), (0, 0), (4, 0), (4, 0), (5, 1)]
