"""Link documents whose sets of word shingles are alike, with parity sketches.

The shingles of a document are dealt into buckets, and the hashes in each
bucket are XORed. Two documents with a Jaccard similarity of at least 0.8 differ
in at most a ninth of their summed shingles, so with more buckets than that, at
least one bucket holds the same shingles in both and has the same parity. Sizes
are split into bands, since the number of differences depends on them, and the
documents around each border between two bands meet in a band of their own.

Similar documents have more buckets in common than the one that finds them. So
each document leaves out as many of its most common parities as still leaves
one in common with every similar document. Passages that very many documents
share, such as licences, then don't make them candidates of each other.

Documents that seem related are gathered in families first, and compared in full
there. Similar documents that ended up in different families still share a parity.
So the holders of each parity that several families share are compared by 2,048-bit
parity sketches, whose Hamming distance is a lower bound for the number of differing
shingles. Links that connect those that can be similar form further families, which
are compared in full, too. There are fewer such links than holders, while the pairs
would grow with the square of the number of copies of a text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm import repeats
from ladderflow.llm.components import components
from ladderflow.llm.words import LOWER_ASCII, WordHashes, Windows, mixed, stored

SHINGLE = 5
SIMILAR_PERCENT = 80
#: Documents that seem at least this similar are put in one family. This decides where they are compared, not which ones link.
RELATED_PERCENT = 50
#: Further deals of the shingles for documents with too many empty buckets.
DEALS = 4
#: Families are formed from the smallest shared parities of each document and its neighbours there.
SMALLEST = 16
NEAR = 4
#: Bits of the second sketch, which tells apart long texts as well.
LONG_BITS = 2048
#: Up to so many members of families are sent to all tasks, to find their texts without moving the others.
BROADCAST_MEMBERS = 2_000_000
#: Documents of a family that are compared in one task.
BLOCK_DOCS = 2000
#: Holders of parities that are compared by their sketches in one task, unless one parity has more.
GROUP_HOLDERS = 4000
#: Shared shingles that a task looks at together; this bounds memory only.
SHARED_AT_ONCE = 1_000_000

SKETCH = [f"s{i}" for i in range(4)]
_STEP = 0x9E3779B97F4A7C15
_FIRST = np.ones(1, bool)
_hashes = WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle."""
    words = text.translate(LOWER_ASCII).split()
    return np.unique(Windows(_hashes.of(words)).of(min(SHINGLE, len(words)))) if words else np.zeros(0, np.uint64)


def _bands(size: int) -> list[tuple[int, int]]:
    """Number and most differences of each band that a set of this size belongs to."""
    low = 1 << (size.bit_length() - 1)
    bands = [(2 * low, (4 * low - 2) // 9)]
    for border in (low, 2 * low):  # pairs of a smaller set below the border and a larger one from it on
        if border > 1 and 5 * size >= 4 * border and 4 * size <= 5 * (border - 1) or border > 1 and border <= size <= 5 * (border - 1) / 4:
            bands.append((2 * border + 1, (border - 1) // 4))
    return bands


def bucket_parities(items: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Hashes that any two similar sets have some of in common, in groups, and how many each group can spare.

    Equal empty buckets say nothing, so only filled ones count. They suffice
    unless both sets have very many empty buckets. Such sets are dealt again, and
    in the end each of their shingles counts by itself. Of n filled buckets, at
    least n - `most` are the same in every similar set, so all of these but one
    can be spared.
    """
    found = []
    for band, most in _bands(len(items)) if len(items) else ():
        buckets = most + 1 + (most + 2) // 3
        for deal in range(DEALS):
            # Shingle hashes are random already, so one multiplication deals them anew.
            factor = np.uint64(_STEP * (2 * (band * DEALS + deal) + 1) % (1 << 64))
            bucket = ((items * factor) >> np.uint64(32)) % np.uint64(buckets)
            if buckets <= 1 << 16:
                bucket = bucket.astype(np.uint16)  # sorted in linear time
            order = np.argsort(bucket, kind="stable")
            ranked = bucket[order]
            first = np.flatnonzero(np.concatenate([_FIRST, ranked[1:] != ranked[:-1]]))
            parity = np.bitwise_xor.reduceat(items[order], first)
            found.append(((parity + ranked[first]) * factor, max(0, len(first) - most - 1)))
            if len(first) > most:
                break
        else:
            found.append((mixed(items + mixed(np.array([band], np.uint64))), 0))
    return found


def _rare_shared(items: np.ndarray, known: np.ndarray, often: np.ndarray, buckets: int) -> np.ndarray:
    """The parities of a set that others have too, without the most common ones that it can spare.

    All documents rank parities alike, by how common they are and then by value.
    So the first in this order that two similar sets have in common comes before
    all that either leaves out.
    """
    kept = [np.zeros(0, np.uint64)]
    for parities, spare in bucket_parities(items) if len(known) else ():
        short = repeats.shortened(parities, buckets)
        place = np.minimum(np.searchsorted(known, short), len(known) - 1)
        shared = np.flatnonzero(known[place] == short)
        if len(shared) > spare:
            parities, common = parities[shared], often[place[shared]]
            kept.append(parities[np.lexsort((parities, common))][: len(parities) - spare] if spare else parities)
    return np.unique(np.concatenate(kept))


def _sketch(items: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the shingles in each of `bits` buckets, as 64-bit numbers."""
    return np.packbits(np.bincount((items & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).view(np.int64)


def _similar(a: np.ndarray, b, common):
    return 100 * common >= SIMILAR_PERCENT * (a + b - common)


def _may_link(apart: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether two sets of `total` elements in all can be similar, with sketches `apart` bits from each other."""
    return apart * (100 + SIMILAR_PERCENT) <= (100 - SIMILAR_PERCENT) * total


def _related(apart: Column, total: Column, bits: int) -> Column:
    """Whether the sketches are no further apart than those of sets with `RELATED_PERCENT` are on average."""
    differing = total * ((100 - RELATED_PERCENT) / (100 + RELATED_PERCENT))
    return apart <= (1 - F.exp(differing * (-2 / bits))) * (bits / 2)


def _seem_related(one: str, other: str) -> Column:
    """Whether two rows seem related by their sizes and short sketches."""
    a, b = F.col(f"{one}.size"), F.col(f"{other}.size")
    apart = sum((F.bit_count(F.col(f"{one}.{s}").bitwiseXOR(F.col(f"{other}.{s}"))) for s in SKETCH), F.lit(0))
    return (F.least(a, b) * 100 >= RELATED_PERCENT * F.greatest(a, b)) & _related(apart, a + b, 64 * len(SKETCH))


def _narrowed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that seem related by their long sketches, too."""
    side = lambda name: docs.select(F.col("row").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_related(apart, F.col("size_a") + F.col("size_b"), LONG_BITS)).select("a", "b")


def _connecting(ids: np.ndarray, alike: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect each document with the earlier ones that `alike` tells for its place."""
    parent = np.arange(len(ids))
    links = []
    for doc in range(1, len(ids)):
        for other in np.unique(parent[:doc][alike(doc)]):
            if parent[doc] != other:
                links.append((ids[doc], ids[other]))
                low, high = sorted((parent[doc], other))
                parent[parent == high] = low
    return links


def _links_table(links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _linked_in_family(table: pa.Table) -> pa.Table:
    """Links that connect all similar documents of two blocks of a family (or of one)."""
    ids = table.column("row").to_numpy()
    unpack = zstandard.ZstdDecompressor().decompress
    sets = [shingles(unpack(text.as_py())) for text in table.column("packed")]
    sizes = np.array([len(items) for items in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    del sets
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    code = np.empty(len(items), np.int32)
    code[order] = np.cumsum(first) - 1
    holders = owner[order]  # by shingle, and by document within it
    starts = np.append(np.flatnonzero(first), len(items))
    del items, owner, order, ranked, first
    step = max(1, SHARED_AT_ONCE // len(ids))  # a shingle has at most one holder a document
    ends = np.cumsum(sizes)

    def alike(doc: int) -> np.ndarray:
        own = code[ends[doc] - sizes[doc] : ends[doc]]
        common = np.zeros(len(ids), np.int64)
        for some in (own[i : i + step] for i in range(0, len(own), step)):
            begin, count = starts[some], starts[some + 1] - starts[some]
            at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            common += np.bincount(holders[at], minlength=len(ids))
        return _similar(sizes[:doc], sizes[doc], common[:doc])

    return _links_table(_connecting(ids, alike))


def _linked_by_sketch(table: pa.Table) -> pa.Table:
    """Links that connect documents of different families which share a parity and can be similar."""
    table = table.sort_by([("held", "ascending"), ("row", "ascending")])  # so that links found at several parities are the same
    held, ids, families, sizes = (table.column(name).to_numpy() for name in ("held", "row", "family", "size"))
    sketches = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    links = []
    borders = np.flatnonzero(held[1:] != held[:-1]) + 1
    for start, end in zip([0, *borders], [*borders, len(ids)]):
        family, size, sketch = families[start:end], sizes[start:end], sketches[start:end]

        def alike(doc: int) -> np.ndarray:
            apart = np.bitwise_count(sketch[:doc] ^ sketch[doc]).sum(axis=1, dtype=np.int64)
            low, high = np.minimum(size[:doc], size[doc]), np.maximum(size[:doc], size[doc])
            return (family[:doc] != family[doc]) & (100 * low >= SIMILAR_PERCENT * high) & _may_link(apart, low + high)

        links += _connecting(ids[start:end], alike)
    return _links_table(list(set(links)))


def _across(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Families of documents that can be similar but are in different families (`placed`: `parity`, `row`, `family`)."""
    mixed = (
        placed.groupBy("parity")
        .agg(F.count("*").alias("holders"), F.min("family").alias("low"), F.max("family").alias("high"), F.bit_xor(F.xxhash64("row")).alias("who"))
        .where("low < high")
        .groupBy("holders", "low", "high", "who")  # copies share very many parities, of which one will do
        .agg(F.min("parity").alias("parity"))
        .select("parity", F.ceil(F.col("holders") / BLOCK_DOCS).cast("int").alias("blocks"))
    )
    rows = stored(placed.join(mixed, "parity"), "across")
    groups = 1 + rows.count() // GROUP_HOLDERS
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    links = (
        rows.join(docs.select("row", "size", "sketch"), "row")
        .select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("row", "family", "size", "sketch", F.xxhash64("parity", F.least("block", "other"), F.greatest("block", "other")).alias("held"))
        .groupBy(F.pmod("held", F.lit(groups)))
        .applyInArrow(_linked_by_sketch, "a long, b long")
    )
    return components(links)


def _compared(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links within each family, compared in blocks of bounded size."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = F.broadcast(families) if families.count() <= BROADCAST_MEMBERS else families
    return (
        sets.join(members, sets["row"] == members["node"])
        .join(sizes, "component")
        .select("row", "packed", "component", block.alias("block"), other.alias("other"))
        .groupBy("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .applyInArrow(_linked_in_family, "a long, b long")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document.

    The component is the smallest `doc_id` that links lead to, the document
    included. A null text, or one without words, has no shingles and no links. A
    null `doc_id` has a null component. Extra columns are ignored; repeated rows
    are copies of each other.
    """
    parted, buckets = repeats.grouped(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def asked(table: pa.Table) -> np.ndarray:
        distinct = {items.tobytes(): items for items in (shingles(text.as_py() or b"") for text in table.column("text"))}
        return np.concatenate([np.zeros(0, np.uint64), *(parities for items in distinct.values() for parities, _ in bucket_parities(items))])

    def described(table: pa.Table, answered: pa.Table) -> pa.Table:
        (known, often), rows, pack = repeats.received_counts(answered), [], zstandard.ZstdCompressor(3).compress
        for text in table.column("text"):
            items = shingles(text.as_py() or b"")
            shared = _rare_shared(items, known, often, buckets).view(np.int64)
            kind = np.bitwise_xor.reduce(mixed(items)), np.add.reduce(mixed(items ^ np.uint64(1)))
            rows.append((len(items), *np.array(kind, np.uint64).view(np.int64).tolist(), shared, pack(text.as_py()) if len(shared) else None, _sketch(items, LONG_BITS) if len(shared) else None, *_sketch(items, 256).tolist()))
        columns = list(zip(*rows)) or [()] * (6 + len(SKETCH))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), *[pa.int64()] * len(SKETCH))
        names = ["doc_id", "size", "kind", "check", "shared", "packed", "sketch", *SKETCH]
        return pa.table([table.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    answered = repeats.ask(parted, asked, buckets, counted=True)
    sketch_type = ", ".join(f"{s} long" for s in SKETCH)
    everything = stored(
        parted.groupBy("part")
        .cogroup(answered.groupBy("part"))
        .applyInArrow(described, f"doc_id {id_type}, size long, kind long, check long, shared array<long>, packed binary, sketch array<long>, {sketch_type}")
        .withColumn("row", F.monotonically_increasing_id()),
        "shingles",
    )
    # Documents with equal sets stand together as one.
    alike = ["size", "kind", "check"]
    kinds = stored(everything.where("size > 0").groupBy(*alike).agg(F.min("row").alias("first")), "sets")
    chosen = everything.where("size(shared) > 0").join(kinds.select(F.col("first").alias("row")), "row", "left_semi")
    doc = F.struct("row", "size", *SKETCH).alias("doc")
    order = Window.partitionBy("parity").orderBy(F.xxhash64("doc.row"))
    pairs = (
        chosen.select(F.explode(F.slice(F.array_sort("shared"), 1, SMALLEST)).alias("parity"), doc)
        .select("doc", *(F.lag("doc", n).over(order).alias(f"near{n}") for n in range(1, NEAR + 1)))
        .select(
            F.col("doc.row").alias("a"),
            F.explode(
                F.filter(F.array(*(F.when(_seem_related("doc", f"near{n}"), F.col(f"near{n}.row")) for n in range(1, NEAR + 1))), lambda x: x.isNotNull())
            ).alias("b"),
        )
    )
    described_docs = everything.where("size(shared) > 0")
    families = stored(components(_narrowed(pairs.distinct(), described_docs)), "families")
    placed = chosen.join(families.toDF("row", "component"), "row", "left").select(
        F.explode("shared").alias("parity"), "row", F.coalesce("component", "row").alias("family")
    )
    across = _across(placed, described_docs).withColumn("component", -1 - F.col("component"))  # numbered apart from the others
    links = _compared(described_docs.select("row", "packed"), families.unionByName(across))
    groups = components(links)
    member = (
        everything.select("row", "doc_id", *alike)
        .join(kinds, alike, "left")
        .join(groups.toDF("first", "component"), "first", "left")
        .select("row", "doc_id", "size", F.coalesce("component", "first", "row").alias("component"))
    )
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(smallest, "component").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each component: the one with the smallest `doc_id`.

    Documents without words or without `doc_id` stay. Of repeated rows one stays.
    """
    copies = similar_documents(docs).where("n_shingles > 0 and doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("doc"))  # so that no name can clash
    rank = Window.partitionBy("doc.doc_id", F.xxhash64("doc.text")).orderBy("doc.doc_id")
    return kept.withColumn("rank", F.row_number().over(rank)).where("rank = 1 or doc.doc_id is null").select("doc.*")
