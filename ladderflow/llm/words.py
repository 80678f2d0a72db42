"""Words of a text as numbers, and hashes of word windows.

Words are runs of anything but ASCII white space, which is how `bytes.split()`
cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ladderflow.session import work_folder

#: Words a worker remembers before it starts anew; this bounds memory only.
REMEMBERED_WORDS = 1_000_000

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)

#: A-Z become a-z.
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class WordHashes(dict):
    """Word -> 64-bit hash, computed once per worker for each word it meets."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        number = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = number
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    numbers = numbers ^ (numbers >> np.uint64(32))
    numbers = numbers * np.uint64(0xD6E8FEB86659FD93)
    numbers ^= numbers >> np.uint64(32)
    numbers *= np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


class Windows:
    """Hashes of all windows of consecutive words, for any window length.

    `of(n)[i]` depends only on words i to i+n-1, so equal word sequences have
    equal hashes wherever they stand.
    """

    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, words: np.ndarray):
        if len(self._powers[0]) <= len(words):
            size = 1 << int(len(words)).bit_length()
            Windows._powers = tuple(
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
                for base in (_STEP, _BACK)
            )
        up, self.down = self._powers
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])

    def of(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        count = max(0, len(self.sums) - length)
        if at is None:
            return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count]) if count else np.zeros(0, np.uint64)
        return mixed((self.sums[at + length] - self.sums[at]) * self.down[at])


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of `size` words lie in any of the given windows."""
    marks = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(marks[:size]) > 0


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    ranked = values[order]
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(values), bool)
    out[order] = same[1:] | same[:-1]
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    What follows then survives lost executors without running `df` again.
    """
    spark: SparkSession = df.sparkSession
    path = work_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
