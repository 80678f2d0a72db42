"""Drop lines that another document has already, with perfect hashing.

Documents are dealt into parts of bounded size. The hashes of all lines that
several documents hold go into an index of many shards. Each shard is a minimal
perfect hash, which gives every line a slot of its own with about three bits a
line, and arrays over these slots: a fingerprint, the number of documents, and
the first document. Parts look up each of their different lines once, so a line
that a third of all documents share costs one question a part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.words import LOWER_ASCII, mixed, stored

#: Shorter lines (in characters, without white space around them) always stay.
MIN_CHARS = 10
#: Text in one part, and questions to one shard; these bound the memory of a task.
PART_BYTES = 32 << 20
SHARD_LINES = 500_000
#: Bits for each line that a level of the hash has to place.
BITS_A_LINE = 2

_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a character
_SHARD = "shard int, levels array<binary>, fingerprints binary, holders binary, owners binary"


def line_hashes(text: bytes) -> list[int]:
    """96-bit hash of each line, in lower case and without white space around it; 0 for a short one."""
    return [
        xxhash.xxh3_128_intdigest(key) >> 32 if len(key) >= MIN_CHARS and len(key.translate(None, _CONTINUATION)) >= MIN_CHARS else 0
        for key in map(bytes.strip, text.translate(LOWER_ASCII).split(b"\n"))
    ]


def _positions(line: np.ndarray, mark: np.ndarray, level: int, size: int) -> np.ndarray:
    return mixed(line + mixed(mark + np.uint64(level << 32))) % np.uint64(size)


def perfect_hash(line: np.ndarray, mark: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash over different (line, mark) pairs, as 64-bit words.

    A level has a bit for each position that exactly one pair falls on; the
    pairs that share a position go on to the next level.
    """
    levels = []
    while len(line):
        size = 64 * (BITS_A_LINE * len(line) // 64 + 1)
        at = _positions(line, mark, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        line, mark = line[~alone[at]], mark[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], line: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Slot of each pair: the number of bits before its own. Pairs that aren't in the hash get any slot, or -1."""
    found, left, before = np.full(len(line), -1), np.arange(len(line)), 0
    for level, words in enumerate(levels):
        at = _positions(line[left], mark[left], level, 64 * len(words))
        word, bit = words[at >> np.uint64(6)], at & np.uint64(63)
        ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        rank = before + ones[at >> np.uint64(6)] - np.bitwise_count(word >> bit)
        here = (word >> bit) & np.uint64(1) == 1
        found[left[here]] = rank[here]
        left, before = left[~here], before + int(ones[-1])
    return found


def _fingerprints(line: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return mixed(line ^ mixed(mark))


def _unsigned(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy().view(np.uint64)


def _index_shard(key: tuple, table: pa.Table) -> pa.Table:
    line, mark = _unsigned(table, "line"), _unsigned(table, "mark")
    levels = perfect_hash(line, mark)
    order = np.argsort(slots(levels, line, mark))
    arrays = (_fingerprints(line, mark), table.column("holders").to_numpy(), table.column("owner").to_numpy())
    return pa.table(
        [
            pa.array([key[0].as_py()], pa.int32()),
            pa.array([[words.tobytes() for words in levels]], pa.list_(pa.binary())),
            *(pa.array([values[order].tobytes()], pa.binary()) for values in arrays),
        ],
        ["shard", "levels", "fingerprints", "holders", "owners"],
    )


def _look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
    """Answers for the asked lines that are in the index."""
    names = ["part", "line", "mark", "holders", "owner"]
    if not len(asked) or not len(index):
        return pa.table([pa.array([], pa.int32()), *[pa.array([], pa.int64())] * 4], names)
    shard = index.to_pylist()[0]
    line, mark = _unsigned(asked, "line"), _unsigned(asked, "mark")
    slot = slots([np.frombuffer(words, np.uint64) for words in shard["levels"]], line, mark)
    known = (slot >= 0) & (np.frombuffer(shard["fingerprints"], np.uint64)[slot] == _fingerprints(line, mark))
    answers = [np.frombuffer(shard[name], np.int64)[slot[known]] for name in ("holders", "owners")]
    return pa.table([asked.column("part").to_numpy()[known], *(values[known].view(np.int64) for values in (line, mark)), *answers], names)


def line_index(held: DataFrame, shards: int) -> DataFrame:
    """The index of all lines with two or more documents, one row for each shard.

    `held` has `line`, `mark`, `holders` (a number of documents) and `owner`
    (the first of them), which are put together for each line.
    """
    shared = held.groupBy("line", "mark").agg(F.sum("holders").alias("holders"), F.min("owner").alias("owner")).where("holders > 1")
    return shared.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(_index_shard, _SHARD)


def _shard(shards: int):
    return F.pmod("line", F.lit(shards)).cast("int")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2) -> DataFrame:
    """`doc_id`, `n_lines`, `n_dropped` and `text` (without dropped lines) of every document.

    A line of ten or more characters that stands in at least `min_docs`
    documents stays in the one with the smallest `doc_id` only, as often as it
    stands there. Case and surrounding white space make no difference. A null or
    empty text is one empty line. Rows with the same `doc_id` count as one
    document; rows without one keep all lines and don't count. Extra columns are
    ignored. `doc_id` is a whole number.
    """
    parts = 1 + (docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // PART_BYTES
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")
    )

    def hashed(batches):
        for batch in batches:
            parts, ids, lines = [], [], []
            for part, doc, text in zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
                found = {line for line in line_hashes(text.as_py() or b"") if line}
                lines += found
                parts += [part] * len(found)
                ids += [doc] * len(found)
            line = np.array([x >> 32 for x in lines], np.uint64).view(np.int64)
            mark = np.array([x & 0xFFFFFFFF for x in lines], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(ids, pa.int64()), pa.array(line), pa.array(mark)], ["part", "doc_id", "line", "mark"])

    lines = dealt.where("doc_id is not null").mapInArrow(hashed, "part int, doc_id long, line long, mark long")
    # All rows of a document are in one part, so its lines count once.
    held = stored(
        lines.repartition("part").groupBy("part", "line", "mark").agg(F.count_distinct("doc_id").alias("holders"), F.min("doc_id").alias("owner")), "lines"
    )
    shards = 1 + held.count() // SHARD_LINES
    asked = held.select(_shard(shards).alias("shard"), "part", "line", "mark")
    answers = (
        asked.groupBy("shard")
        .cogroup(line_index(held, shards).groupBy("shard"))
        .applyInArrow(_look_up, "part int, line long, mark long, holders long, owner long")
        .where(F.col("holders") >= min_docs)
    )

    def cleaned(table: pa.Table, answered: pa.Table) -> pa.Table:
        keys = zip(_unsigned(answered, "line").tolist(), answered.column("mark").to_pylist())
        owner = {(line << 32) + mark: first for (line, mark), first in zip(keys, answered.column("owner").to_pylist())}
        rows = []
        for doc, text in zip(table.column("doc_id").to_pylist(), table.column("text")):
            text = text.as_py() or b""
            lines = text.split(b"\n")
            kept = [line for line, key in zip(lines, line_hashes(text)) if doc is None or owner.get(key, doc) >= doc]
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
        columns = list(zip(*rows)) or [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.table([table.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_lines", "n_dropped", "text"])

    return (
        dealt.groupBy("part")
        .cogroup(answers.groupBy("part"))
        .applyInArrow(cleaned, "doc_id long, n_lines long, n_dropped long, text string")
    )
