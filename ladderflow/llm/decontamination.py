"""Find benchmark passages in training documents with suffix arrays.

Every batch of documents is a shard with a suffix array of its own: the
positions of its words, sorted by the words that follow. Every suffix of every
benchmark item is then looked up in it by binary search. Positions whose
following words don't all occur in the benchmark can't match and are left out,
so a shard's array holds few of its words and never leaves its task.

Only the first and last window of each match are listed, where the word before or
after it differs. A word that an item and a text repeat thousands of times
therefore doesn't pair up all places where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderflow.llm.words import stored

WINDOW = 10
#: Benchmark words that one look-up table may hold. Larger benchmarks are searched in several
#: passes over the documents, and only the table of the current pass is in memory.
TABLE_WORDS = 1_000_000

#: A-Z become a-z, 0-9 and a-z stay, all other ASCII separates words.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256)
)
_LAST = 0xFFFFFFFF
_MATCH = "struct<item_id:{},item_word:int,doc_word:int,n_words:int>"


def _keys(table: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings, which sort like the rows."""
    return np.ascontiguousarray(table, ">u4").view(f"S{4 * table.shape[1]}").ravel()


class Passages:
    """Suffixes of benchmark items, as keys to look up in a shard's suffix array."""

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW):
        self.window = window
        self.ids, self.codes = [], {}
        windows, sizes, owners, places, around = [], [], [], [], []
        for item_id, text in items:
            words = (text or b"").translate(WORD_BYTES).split()
            if not words:
                continue
            codes = [self.codes.setdefault(word, len(self.codes) + 1) for word in words]
            size = min(window, len(codes))
            bordered = [0, *codes, 0]
            for place in range(len(codes) - size + 1):
                windows.append(codes[place : place + size] + [0] * (window - size))
                sizes.append(size)
                owners.append(len(self.ids))
                places.append(place)
                around.append((bordered[place], bordered[place + size + 1]))
            self.ids.append(item_id)
        self.sizes, self.owners, self.places = (np.array(x, np.int64) for x in (sizes, owners, places))
        self.around = np.array(around, np.uint32).reshape(-1, 2)
        self.lowest = np.array(windows, np.uint32).reshape(-1, window)
        self.highest = np.where(np.arange(window) < self.sizes[:, None], self.lowest, _LAST).astype(np.uint32)
        self.first, self.last = _keys(self.lowest), _keys(self.highest)

    def _borders(self, which: np.ndarray, side: int, suffixes: np.ndarray, shard: np.ndarray, beside: np.ndarray) -> np.ndarray:
        """Item, diagonal, place in the shard and size of those equal windows that have different words beside them.

        The suffixes are sorted by their window and the word `beside` it, so the
        places with the same word as the item has there are one range, which is left out.
        """
        keys = _keys(np.column_stack([shard, beside]))
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        mine, lowest = self.around[which, side], self.lowest[which]
        bound = lambda rows, word, end: np.searchsorted(keys, _keys(np.column_stack([rows, np.broadcast_to(np.uint32(word), len(rows))])), end)
        low, high = bound(lowest, 0, "left"), bound(self.highest[which], _LAST, "right")
        same = [np.where(mine > 0, bound(lowest, mine, end), low) for end in ("left", "right")]
        begin, n = np.concatenate([low, same[1]]), np.concatenate([same[0] - low, high - same[1]])
        which = np.repeat(np.tile(which, 2), n)
        at = suffixes[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(len(which))]
        found = np.stack([self.owners[which], at - self.places[which], at, self.sizes[which]])
        return found[:, np.lexsort(found[2::-1])]

    def search(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple]]]:
        """Words of each text, and its longest matches: item, word in the item, word in the text, words."""
        counts, parts = [], []
        gap = np.zeros(self.window, np.uint32)
        for text in texts:
            words = text.translate(WORD_BYTES).split()
            counts.append(len(words))
            parts += [np.fromiter(map(self.codes.get, words, repeat(0)), np.uint32, len(words)), gap]
        found: list[list[tuple]] = [[] for _ in texts]
        if not parts or not len(self.sizes):
            return counts, found
        codes = np.concatenate(parts)
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        shortest = int(self.sizes.min())
        suffixes = np.flatnonzero(known[shortest:] - known[:-shortest] == shortest)
        shard = codes[suffixes[:, None] + np.arange(self.window)]
        keys = np.sort(_keys(shard))
        which = np.flatnonzero(np.searchsorted(keys, self.last, "right") > np.searchsorted(keys, self.first))
        if not len(which):
            return counts, found
        # First and last windows of the matches on one diagonal take turns. Texts end in a gap, so codes[-1] is 0 too.
        item, diagonal, first, _ = self._borders(which, 0, suffixes, shard, codes[suffixes - 1])
        _, _, last, size = self._borders(which, 1, suffixes, shard, codes[suffixes + self.window])
        length = last - first + size
        starts = np.cumsum([0, *(n + self.window for n in counts)])
        owner = np.searchsorted(starts, first, "right") - 1
        for doc, i, item_word, word, n in zip(
            owner.tolist(), item.tolist(), (first - diagonal).tolist(), (first - starts[owner]).tolist(), length.tolist()
        ):
            found[doc].append((self.ids[i], item_word, word, n))
        return counts, found


def _tables(benchmark: DataFrame, window: int) -> Iterator[tuple[Passages, bool]]:
    """The benchmark in blocks of bounded size, each read when it is asked for, and whether it is the last."""
    words = benchmark.select(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    blocks = 1 + words // TABLE_WORDS
    items = benchmark.select("item_id", F.col("text").cast("binary"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield Passages([(i, t and bytes(t)) for i, t in rows], window), block == blocks - 1


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id`, `n_words` and `matches` of every document.

    A match is a longest run of at least `window` words that stands in an item
    and in the document; an item with fewer words matches as a whole. Null or
    empty texts have no words and no matches. Extra columns are ignored, and
    repeated rows give repeated results.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, n_words long, matches array<{_MATCH.format(id_type)}>"
    names = ("item_id", "item_word", "doc_word", "n_words")
    arrow = to_arrow_schema(StructType.fromDDL(f"{schema}, text_hash long"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))

    def searched(table: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, found = table.value.search([text.as_py() or b"" for text in batch.column(1)])
                yield pa.RecordBatch.from_pylist(
                    [
                        {"doc_id": doc, "n_words": n, "matches": [dict(zip(names, match)) for match in matches], "text_hash": text_hash}
                        for doc, n, matches, text_hash in zip(batch.column(0).to_pylist(), counts, found, batch.column(2).to_pylist())
                    ],
                    schema=arrow,
                )

        return texts.mapInArrow(search, f"{schema}, text_hash long")

    earlier = None
    for passages, last in _tables(benchmark, window):
        table = docs.sparkSession.sparkContext.broadcast(passages)
        found = searched(table)
        if not last:
            found = stored(found.where(F.size("matches") > 0).dropDuplicates(["doc_id", "text_hash"]), "matches")
            table.destroy(blocking=True)
            earlier = found if earlier is None else earlier.union(found)
    if earlier is None:
        return found.drop("text_hash")
    more = earlier.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.flatten(F.collect_list("matches")).alias("more"))
    return found.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "n_words", F.when(F.col("more").isNull(), F.col("matches")).otherwise(F.concat("more", "matches")).alias("matches")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words inside benchmark passages, the items they come from, and a verdict.

    Null and empty texts, and an empty benchmark, give no hits. Repeated rows give
    repeated results; extra columns are ignored.
    """
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.doc_word.alias("start"), (m.doc_word + m.n_words).alias("end"))))
    hit = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct(
            (s.n + F.greatest(F.lit(0), x.end - F.greatest(s.end, x.start))).cast("long").alias("n"), F.greatest(s.end, x.end).alias("end")
        ),
        lambda s: s.n,
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item_id.cast("string")), lambda i: i.isNotNull())))
    return (
        find_passages(docs, benchmark, window)
        .select("doc_id", "n_words", hit.alias("n_hit"), items.alias("items"), "matches")
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark passage.

    Null and empty texts have none. Repeated rows are judged alike. All columns
    stay, whatever their names.
    """
    found = find_passages(docs, benchmark, window).where(F.size("matches") > 0).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
