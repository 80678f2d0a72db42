"""Find out which of very many hashes occur more than once.

Documents are dealt into small groups. Each group asks about its hashes, at most
two copies of each, so a hash that a third of all documents share costs a few
bytes a group. The questions are dealt out by hash, answered where all copies of
a hash meet, and go back to the groups that asked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_DOCS = 256
GROUPS_PER_BUCKET = 8

_ASKED = "bucket int, part int, hashes array<long>"
_ASKED_SHORT = "bucket int, part int, hashes array<int>"


def shortened(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Hashes cut to 32 bits and the bucket, for questions where a rare false yes does no harm."""
    return (hashes >> np.uint64(32) << np.uint64(32)) + hashes % np.uint64(buckets)


def grouped(docs: DataFrame) -> tuple[DataFrame, int]:
    """`doc_id`, `text` (bytes) and `part`, the number of a document's group; and how hashes are dealt out."""
    parts = 1 + docs.count() // GROUP_DOCS
    part = F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(parts)), F.lit(parts)).cast("int")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), part.alias("part")), max(64, parts // GROUPS_PER_BUCKET)


def questions(part: int, hashes: np.ndarray, buckets: int, short: bool = False) -> pa.Table:
    """One row for each bucket, with the hashes (or short hashes) that belong there."""
    hashes, counts = np.unique(hashes, return_counts=True)
    hashes = np.concatenate([hashes, hashes[counts > 1]])
    bucket = hashes & np.uint64(0xFFFFFFFF) if short else (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, first = np.unique(bucket[order], return_index=True)
    values = (hashes[order] >> np.uint64(32)).astype(np.uint32).view(np.int32) if short else hashes[order].view(np.int64)
    lists = pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), pa.array(values))
    return pa.table([pa.array(bucket.astype(np.int32)), pa.array(np.full(len(bucket), part, np.int32)), lists], ["bucket", "part", "hashes"])


def _answer(asked: pa.Table) -> pa.Table:
    return _answer_counted(asked).drop_columns("often")


def _answer_counted(asked: pa.Table) -> pa.Table:
    """Hashes asked for more than once, with a small number that grows with how often that was."""
    lists = asked.column("hashes").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    part = np.repeat(asked.column("part").to_numpy(), sizes)
    hashes = lists.flatten().to_numpy()
    if hashes.dtype == np.int32:  # one bucket's short hashes get its number back
        hashes = (hashes.astype(np.int64) << 32) + (asked.column("bucket")[0].as_py() if len(asked) else 0)
    order = np.lexsort((part, hashes))
    hashes, part = hashes[order], part[order]
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = hashes[1:] == hashes[:-1]
    again = same[1:] | same[:-1]
    sizes = np.diff(np.append(np.flatnonzero(~same[:-1]), len(hashes)))
    often = np.repeat((4 * np.log2(np.maximum(sizes, 1))).astype(np.int8), sizes)[again]
    hashes, part = hashes[again], part[again]
    order = np.argsort(part, kind="stable")
    part, first = np.unique(part[order], return_index=True)
    offsets = np.append(first, len(order)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in (hashes, often)]
    return pa.table([pa.array(part), *lists], ["part", "hashes", "often"])


def ask(docs: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray], buckets: int, counted: bool = False) -> DataFrame:
    """`part` and `hashes`: those short hashes of each group that occur again anywhere.

    With `counted`, `often` tells how common each of them is.
    """

    def asked_by(key: tuple, table: pa.Table) -> pa.Table:
        return questions(key[0].as_py(), shortened(hashes_of(table), buckets), buckets, short=True)

    asked = docs.groupBy("part").applyInArrow(asked_by, _ASKED_SHORT)
    if counted:
        return asked.groupBy("bucket").applyInArrow(_answer_counted, "part int, hashes array<long>, often array<tinyint>")
    return answers(asked)


def answers(asked: DataFrame) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(_answer, "part int, hashes array<long>")


def received(answered: pa.Table) -> np.ndarray:
    """All hashes in the answers to one group, sorted."""
    lists = answered.column("hashes").combine_chunks()
    return np.unique(lists.flatten().to_numpy().view(np.uint64)) if len(lists) else np.zeros(0, np.uint64)


def received_counts(answered: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes in the counted answers to one group, sorted, and how common each is."""
    if not len(answered):
        return np.zeros(0, np.uint64), np.zeros(0, np.int8)
    hashes, often = (answered.column(name).combine_chunks().flatten().to_numpy() for name in ("hashes", "often"))
    hashes, first = np.unique(hashes.view(np.uint64), return_index=True)
    return hashes, often[first]


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
