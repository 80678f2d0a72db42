"""Draw the documents of a corpus that look most like a target corpus.

Runs of one to three words are counted in hashed buckets, for the corpus and for
the target. A bucket that is more frequent in the target than in the corpus has
a gain above zero, and a document weighs as much as the gains of its features
together. A fixed random number for each document (Gumbel noise) is added, so
that the highest scores are a sample in proportion to the weights, without
replacement, and not just the top of a list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from ladderflow.llm.words import stored

BUCKETS = 10_000
LONGEST_RUN = 3
#: Shorter documents are never drawn.
MIN_WORDS = 20
#: Bytes of text that are split at a time; this bounds memory only.
PIECE = 1 << 20

#: ASCII digits, a-z and everything beyond ASCII make words.
WORDS = pre_tokenizers.Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed", invert=True)
#: A-Z become a-z, and ASCII characters that aren't in words become spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

_POSITION_BITS = 33  # of `monotonically_increasing_id`: the number of a row within its partition


def word_offsets(text: bytes) -> tuple[list[int], list[int]]:
    """First byte of each word, and the byte after it, in a text with one space between words."""
    starts, ends, at = [], [], 0
    while at < len(text):
        stop = text.find(b" ", at + PIECE)
        stop = len(text) if stop < 0 else stop
        # One character a byte, so offsets count bytes.
        for _, (start, end) in WORDS.pre_tokenize_str(text[at:stop].decode("latin-1")):
            starts.append(at + start)
            ends.append(at + end)
        at = stop
    return starts, ends


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words."""
    text = b" ".join(text.translate(_PLAIN).split())
    starts, ends = word_offsets(text)
    found = [
        np.fromiter(map(crc32, map(text.__getitem__, map(slice, starts, ends[more:]))), np.uint32, max(0, len(starts) - more))
        for more in range(LONGEST_RUN)
    ]
    return len(starts), (np.concatenate(found) % np.uint32(BUCKETS)).astype(np.uint16)


def _featured(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns, `n_words`, and the buckets of all features as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, buckets = [], []
            for text in batch.column("text"):
                count, found = feature_buckets(text.as_py() or b"")
                counts.append(count)
                buckets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(counts, pa.int64()), pa.array(buckets, pa.binary())], [*names, "n_words", "buckets"]
            )

    types = "".join(f"{n} {docs.schema[n].dataType.simpleString()}, " for n in names)
    return docs.select(*names, F.col("text").cast("binary").alias("text")).mapInArrow(run, f"{types}n_words long, buckets binary")


def _histogram(featured: DataFrame) -> np.ndarray:
    """How many features lie in each bucket, added up in every task and then over all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column("buckets"):
                counts += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in featured.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of a nat each: how much more frequent each bucket is in the target, with one feature added to each."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """`doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` of every document.

    `percent` of the documents with at least 20 words and a `doc_id` are drawn
    and ranked from 1 on by score, ties by the smaller `doc_id`; the others have
    a null rank. A null or empty text has no features and a weight of 0.
    Repeated rows are scored alike and ranked one after another. Extra columns
    are ignored; an empty target or corpus is allowed.
    """
    featured = stored(_featured(docs.select("doc_id", "text"), "doc_id"), "features")
    gain = gains(_histogram(featured), _histogram(_featured(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(buckets.as_py(), np.uint16) for buckets in batch.column("buckets")]
            weights = [int(gain[buckets].sum()) for buckets in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32))))
    scored = stored(
        featured.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise)
        .withColumn("eligible", (F.col("n_words") >= MIN_WORDS) & F.col("doc_id").isNotNull()),
        "scores",
    )
    return _ranked(scored, percent)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the best-scored eligible rows, across all partitions of a sort.

    A row's place is its number within its partition plus the sizes of the
    partitions before it, so only one number a partition is gathered.
    """
    placed = stored(
        scored.orderBy(F.desc("eligible"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()), "ranks"
    )
    part = F.shiftright("place", _POSITION_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    drawn = percent * sum(row.eligible for row in sizes) // 100
    before = np.cumsum([0, *(row.size for row in sizes)]).tolist()
    offsets = placed.sparkSession.createDataFrame([(row.part, n) for row, n in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(offsets), "part")  # one row a partition
        .select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
    )


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """The drawn documents, with all their columns."""
    ids = importance(docs, target, percent, seed).where("rank is not null").select("doc_id").distinct()
    return docs.join(ids, "doc_id", "left_semi").select(*docs.columns)
