"""Find passages that repeat across documents by sorting suffixes.

A passage of 50 words that stands at two places has the same smallest word
10-gram hash at both, so only smallest hashes that occur again show where
passages may repeat. There, every suffix is cut to 50 words and known by its
hash. The suffixes are sorted in buckets, and those equal to a neighbour are
repeated. This finds every repeated passage, however many near copies it has,
and a passage that very many documents share is no burden for one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ladderflow.llm import repeats
from ladderflow.llm.words import WordHashes, Windows, covered

MIN_WORDS = 50
GRAM = 10

_hashes = WordHashes()


def _sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) of every `span` values in a row."""
    if len(values) < span:
        return values[:0]
    width = 1
    while 2 * width <= span:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - span + width], values[span - width :])


def _minimisers(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions whose hash is the smallest of any `span` in a row that hold it."""
    if len(grams) < span:
        return np.zeros(0, np.int64)
    edge = np.zeros(span - 1, grams.dtype)
    return np.flatnonzero(grams == _sliding(np.concatenate([edge, _sliding(grams, span, np.minimum), edge]), span, np.maximum))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that hold a passage of at least `min_words` words found at another place too.

    Columns: `doc_id`, `n_repeated` (words in such passages) and `passages`
    (first word and number of words of each, in order). Documents without one,
    such as null or shorter texts, have no row. Passages that overlap or touch are
    reported as one. Extra columns are ignored; repeated rows are copies of each other.
    """
    if min_words <= GRAM:
        raise ValueError(f"a passage has more than {GRAM} words")
    parted, buckets = repeats.grouped(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = min_words - GRAM + 1

    def texts(table: pa.Table):
        for text in table.column("text"):
            words = (text.as_py() or b"").split()
            yield len(words), Windows(_hashes.of(words))

    def anchors(table: pa.Table) -> np.ndarray:
        grams = [windows.of(GRAM) for _, windows in texts(table)]
        return np.concatenate([np.zeros(0, np.uint64), *(hashes[_minimisers(hashes, span)] for hashes in grams)])

    def suffixes(key: tuple, table: pa.Table, answered: pa.Table) -> pa.Table:
        """Cut suffixes whose smallest hash occurs again."""
        known, found = repeats.received(answered), [np.zeros(0, np.uint64)]
        for _, windows in texts(table) if len(known) else ():
            smallest = _sliding(windows.of(GRAM), span, np.minimum)
            if len(smallest):
                first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
                again = repeats.among(repeats.shortened(smallest[first], buckets), known)
                found.append(windows.of(min_words, np.flatnonzero(np.repeat(again, np.diff(np.append(first, len(smallest)))))))
        return repeats.questions(key[0].as_py(), np.concatenate(found), buckets)

    def passages(key: tuple, table: pa.Table, answered: pa.Table) -> pa.Table:
        known, rows = repeats.received(answered), []
        for doc, (n_words, windows) in enumerate(texts(table) if len(known) else ()):
            again = np.flatnonzero(repeats.among(windows.of(min_words), known))
            if len(again):
                edges = np.flatnonzero(np.diff(covered(again, min_words, n_words).astype(np.int8), prepend=0, append=0))
                first, size = edges[::2], edges[1::2] - edges[::2]
                rows.append((doc, int(size.sum()), [{"first_word": a, "n_words": n} for a, n in zip(first.tolist(), size.tolist())]))
        owner, n_repeated, found = zip(*rows) if rows else ((),) * 3
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32())]))
        return pa.table(
            [table.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(n_repeated, pa.int64()), pa.array(found, kind)], ["doc_id", "n_repeated", "passages"]
        )

    anchored = repeats.ask(parted, anchors, buckets)
    asked = parted.groupBy("part").cogroup(anchored.groupBy("part")).applyInArrow(suffixes, repeats._ASKED)
    return (
        parted.groupBy("part")
        .cogroup(repeats.answers(asked).groupBy("part"))
        .applyInArrow(passages, f"doc_id {id_type}, n_repeated long, passages array<struct<first_word:int,n_words:int>>")
    )
