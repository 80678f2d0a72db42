"""Remove word sequences that stand elsewhere too.

Short windows are hashed only at the positions of a difference cover: of 21
consecutive positions five are covered, and for any two places in any texts
there is a shift below 21 that leads both to covered positions. So two equal
windows of 35 words always share an aligned anchor of 15 words. Only around
anchors that occur again are the full windows compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ladderflow.llm import repeats
from ladderflow.llm.words import WordHashes, Windows, covered

WINDOW = 35
PERIOD = 21
#: Every difference modulo 21 occurs between two of these.
COVER = (3, 6, 7, 12, 14)
_IS_COVERED = np.isin(np.arange(PERIOD), COVER)

_hashes = WordHashes()


def _anchors(windows: Windows, n_words: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Covered positions and the hashes of the anchors there."""
    size = window - PERIOD + 1
    if n_words < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n_words - size + 1)
    at = at[_IS_COVERED[at % PERIOD]]
    return at, windows.of(size, at)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed`, `kept` (text) and `kept_sha256` of every document.

    A word is removed if a window of `window` words covers it whose words also
    start at any other place, in the same document or another. All windows are
    judged on the texts as they come, so every copy goes. `kept` joins the rest by
    single spaces. A null text has no words. Extra columns are ignored; rows that
    are repeated are copies of each other.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    parted, buckets = repeats.grouped(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def texts(table: pa.Table):
        for text in table.column("text"):
            words = (text.as_py() or b"").split()
            yield words, Windows(_hashes.of(words))

    def anchors(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(_anchors(w, len(words), window)[1] for words, w in texts(table))])

    def extended(key: tuple, table: pa.Table, answered: pa.Table) -> pa.Table:
        """Windows around the anchors that occur again."""
        known, found = repeats.received(answered), [np.zeros(0, np.uint64)]
        for words, windows in texts(table) if len(known) else ():
            at, hashes = _anchors(windows, len(words), window)
            at = at[repeats.among(repeats.shortened(hashes, buckets), known)]
            if len(at):
                first = np.maximum(at - PERIOD + 1, 0)
                starts = np.flatnonzero(covered(first, at + 1 - first, len(words) - window + PERIOD)[: len(words) - window + 1])
                found.append(windows.of(window, starts))
        return repeats.questions(key[0].as_py(), np.concatenate(found), buckets)

    def removed(key: tuple, table: pa.Table, answered: pa.Table) -> pa.Table:
        known, rows = repeats.received(answered), []
        for words, windows in texts(table):
            again = np.flatnonzero(repeats.among(windows.of(window), known))
            gone = covered(again, window, len(words))
            kept = b" ".join([word for word, drop in zip(words, gone.tolist()) if not drop] if len(again) else words)
            rows.append((len(words), int(gone.sum()), kept, hashlib.sha256(kept).hexdigest()))
        n_words, n_removed, kept, digest = zip(*rows) if rows else ((),) * 4
        return pa.table(
            [table.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digest, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"],
        )

    anchored = repeats.ask(parted, anchors, buckets)
    asked = parted.groupBy("part").cogroup(anchored.groupBy("part")).applyInArrow(extended, repeats._ASKED)
    return (
        parted.groupBy("part")
        .cogroup(repeats.answers(asked).groupBy("part"))
        .applyInArrow(removed, f"doc_id {id_type}, n_words long, n_removed long, kept string, kept_sha256 string")
    )
