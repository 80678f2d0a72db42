"""Quality rules for documents, with site boilerplate found by line frequency.

A line that many documents of one host share is boilerplate: a menu, a notice,
a licence. Such lines are removed, and a document with too little left is
rejected. Copies of one text share their lines too, but there the rest of the
text is shared as well, whereas boilerplate stands in ever new text. So copies
count as one document, and are left to de-duplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.words import WordHashes, Windows, covered, repeated, stored

MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: A boilerplate line is in at least so many different documents of a host, and in at least this share of them.
MIN_LINE_DOCS = 20
MIN_LINE_SHARE = 0.002
#: A document is depleted when less than this share of its words is left.
MIN_LEFT_SHARE = 0.3

SYMBOLS = b"#*$%&|<>"
#: Lines are compared in lower case and with all digits equal.
NORMAL = bytes(range(48)) + b"0" * 10 + bytes(range(58, 65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_LINES = "all_lines long, lines array<struct<line:long,n_words:int>>"


def _line_hashes(text: bytes) -> list[int]:
    """Hash of each line in normal form; 0 for a line without words."""
    return [
        xxhash.xxh3_64_intdigest(line) - (1 << 63) if line else 0
        for line in map(bytes.strip, text.translate(NORMAL).split(b"\n"))
    ]


def _measure(text: bytes, hashes: WordHashes) -> tuple:
    words = text.split()
    lines = text.split(b"\n")
    kinds = _line_hashes(text)
    with_words = [line for line, kind in zip(lines, kinds) if kind]
    n_repeat = 0
    if len(words) > 3:
        again = np.flatnonzero(repeated(Windows(hashes.of(words)).of(3)))
        n_repeat = int(covered(again, 3, len(words)).sum())
    sizes: dict[int, int] = {}
    for kind, line in zip(filter(None, kinds), with_words):
        sizes[kind] = sizes.get(kind, 0) + len(line.split())
    chars = len(text.decode("utf-8", "replace")) - len(text) + len(b"".join(words))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(with_words) - len(set(with_words)), n_repeat, reduce(xor, sizes, 0), list(sizes.items())


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Word, symbol and repetition counts of every text, and its distinct lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [_measure(text.as_py() or b"", hashes) for text in batch.column("text")]
            columns = list(zip(*rows)) or [()] * 7
            kind = pa.list_(pa.struct([("line", pa.int64()), ("n_words", pa.int32())]))
            lines = [[dict(zip(("line", "n_words"), line)) for line in found] for found in columns[6]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(lines, kind)],
                ["doc_id", "host", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "all_lines", "lines"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id", F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(run, f"doc_id {kind}, host string, text_hash long, {_COUNTS}, {_LINES}")


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: its counts, whether it is kept, and its boilerplate lines.

    A null text counts as empty and a null host as a host of its own. A
    document fails the base rules with fewer than 50 words or with over half of
    its words in repeated three-word windows. Extra columns are ignored;
    repeated rows give repeated results.
    """
    measured = stored(
        measure(docs.withColumn(host, F.coalesce(F.col(host).cast("string"), F.lit(""))), host)
        .withColumn("row", F.monotonically_increasing_id()),
        "quality",
    )
    lines = measured.select("row", "host", F.inline("lines"))
    sizes = measured.groupBy("host").agg(F.count_distinct("text_hash").alias("host_docs"))
    often = lambda n: (n >= MIN_LINE_DOCS) & (n >= MIN_LINE_SHARE * F.col("host_docs"))
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("n_docs")).join(sizes, "host").where(often(F.col("n_docs"))).drop("n_docs")
    shown = measured.select("row", "host", "all_lines", F.col("n_words").alias("doc_words"), F.inline("lines")).join(frequent, ["host", "line"])
    row = Window.partitionBy("row")
    # What tells a document from its copies is the rest of its lines. If that is little, as in near
    # copies of a long text, its longest frequent line stands for it.
    rest = F.col("doc_words") - F.sum("n_words").over(row)
    other = F.when(rest >= MIN_LEFT_SHARE * F.col("doc_words"), F.col("all_lines").bitwiseXOR(F.expr("bit_xor(line)").over(row))).otherwise(
        F.max(F.struct("n_words", "line")).over(row)["line"]
    )
    boilerplate = (
        shown.select("host", "line", "host_docs", other.alias("other"))
        .groupBy("host", "line", "host_docs")
        .agg(F.count_distinct("other").alias("n_docs"))
        .where(often(F.col("n_docs")))
        .select("host", "line")
    )
    removed = (
        lines.join(boilerplate, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("n_words").alias("n_boilerplate"), F.collect_list("line").alias("boilerplate"))
    )
    left = F.col("n_words") - F.coalesce("n_boilerplate", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.drop("lines", "all_lines", "host")
        .join(removed, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= MIN_LEFT_SHARE * F.col("n_words")))
        .drop("row")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("n_boilerplate", F.lit(0)).alias("n_boilerplate_words"),
    )


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The kept documents, without their boilerplate lines; `n_chars` follows the text.

    A null or empty text fails the rules, so its document goes. Repeated rows are
    judged alike. All columns stay, whatever their names.
    """
    verdicts = (
        judge(docs, host)
        .select("doc_id", "text_hash", "kept", "boilerplate")
        .where(~F.col("kept") | F.col("boilerplate").isNotNull())
        .dropDuplicates(["doc_id", "text_hash"])
        .alias("verdict")
    )
    rows = docs.select(F.struct("*").alias("doc"))  # so that no name can clash
    same = F.col("doc.doc_id").eqNullSafe(F.col("verdict.doc_id")) & (F.xxhash64("doc.text") == F.col("verdict.text_hash"))
    kept = rows.join(verdicts, same, "left").where(F.coalesce("verdict.kept", F.lit(True)))
    names = docs.columns

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, boilerplate = batch.columns
            texts = []
            for text, lines in zip(columns[names.index("text")], boilerplate):
                text = text.as_py()
                if text is not None and lines.is_valid:
                    drop, raw = set(lines.as_py()), text.encode()
                    text = b"\n".join(line for line, kind in zip(raw.split(b"\n"), _line_hashes(raw)) if kind not in drop).decode()
                texts.append(text)
            columns[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    numbered = kept.select("doc.*", "verdict.boilerplate").toDF(*map(str, range(len(names) + 1)))
    cleaned = numbered.mapInArrow(strip, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
