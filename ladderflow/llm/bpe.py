"""Byte-level BPE encoding and decoding.

A text is cut by a split pattern, and each piece is encoded on its own. The
merge ranks act as a finite-state transducer over bytes. It rests on one fact
about BPE: a token sequence is the encoding of its bytes exactly when each pair
of neighbours, encoded together, gives that same pair. So the transducer keeps
every way in which the bytes read so far may still grow into a token, drops a
way as soon as a neighbour pair is impossible, and emits tokens once a single
way is left or all open ways have them in common, so that a long piece isn't
buffered whole. No way is longer than the longest token.

Sets of ways are the states of the deterministic machine. They are built when a
text first needs them and then kept, so only the part of the machine that the
corpus uses ever exists.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Split pattern of the rank files (contractions, letters, numbers, other signs, white space).
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Unicode's White_Space, which \s stands for in the split pattern.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Entries a worker keeps in each of its tables before it starts them anew; this bounds memory only.
TABLE_ENTRIES = 800_000
#: Bytes after which the tokens that all open ways have in common are emitted.
LOOKAHEAD = 256
#: Pieces longer than this are encoded but not remembered.
REMEMBERED_CHARS = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes -> rank of a rank file (default: the file in the folder TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Transducer:
    """Encodes one piece of text (bytes) at a time into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.children: dict[int, int] = {}  # (node, next byte) -> node of the prefix tree
        self.ends: dict[int, int] = {}  # node -> token that ends there
        self.inner: set[int] = set()  # nodes that can still grow
        self.depths = [0]  # number of bytes that lead to each node
        count = 0
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                self.inner.add(node)
                key = node << 8 | byte
                if key not in self.children:
                    count += 1
                    self.children[key] = count
                    self.depths.append(depth)
                node = self.children[key]
            self.ends[node] = rank
        self.steps: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self._forget()

    def _forget(self) -> None:
        self.fits: dict[int, bool] = {}
        # A way is (tree node of the bytes since the last token, that token).
        start = ((0, -1),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: dict[int, tuple[int, int, bool]] = {}

    def _merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """How plain BPE builds a token's bytes: before each merge its rank, the first and the last part."""
        known = self.steps.get(token)
        if known is None:
            whole = self.tokens[token]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            known = self.steps[token] = []
            while True:
                options = [
                    (self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks
                ]
                rank, at = min(options, default=(float("inf"), 0))
                known.append((rank, parts[0], parts[-1]))
                if not options:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) > 1:  # merges never reach this token
                known[0] = (-1, b"", b"")
        return known

    def _fit(self, left: int, token: int) -> bool:
        """Whether the bytes of both tokens, encoded together, give these two tokens.

        Both sides merge on their own until a pair across the border has the
        lowest rank; of equal ranks, the leftmost pair merges first.
        """
        after = self._merges(token)
        if left < 0 or after[0][0] < 0:
            return after[0][0] >= 0
        before = self._merges(left)
        ranks, i, j = self.ranks, 0, 0
        while True:
            rank, _, last = before[i]
            other, first, _ = after[j]
            across = ranks.get(last + first)
            if across is not None and across < rank and across <= other:
                return False
            if rank <= other:
                if rank == float("inf"):
                    return True
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> tuple[int, int, bool]:
        """Next state, the token that ends with this byte, and whether one way is left."""
        ways, children, ends, inner, fits = [], self.children, self.ends, self.inner, self.fits
        ended = -1
        for node, left in self.states[state]:
            node = children.get(node << 8 | byte)
            if node is None:
                continue
            if ended < 0 and node in ends:
                pair = (left + 1) << 32 | ends[node]
                if pair not in fits:
                    fits[pair] = self._fit(left, ends[node])
                if fits[pair]:
                    ended = ends[node]
            if node in inner:
                ways.append((node, left))
        ways.append((0, ended))
        following = tuple(ways)
        number = self.numbers.get(following)
        if number is None:
            number = self.numbers[following] = len(self.states)
            self.states.append(following)
        self.moves[state << 8 | byte] = move = number, ended, len(ways) == 1
        return move

    def _tokens(self, ended: list[int], end: int) -> list[int]:
        """The tokens of the first `end` buffered bytes, read backwards from the one that ends there."""
        found = []
        while end:
            token = ended[end - 1]
            found.append(token)
            end -= self.lengths[token]
        return found[::-1]

    def _settled(self, state: int, ended: list[int]) -> int:
        """Number of buffered bytes up to which all open ways have the same tokens."""
        ends = {len(ended) - self.depths[node] for node, _ in self.states[state]}
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(latest - self.lengths[ended[latest - 1]])
        return ends.pop()

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece.

        Tokens leave the buffer when one way is left, and every LOOKAHEAD bytes
        those that all open ways have in common.
        """
        if len(self.moves) > TABLE_ENTRIES or len(self.fits) > TABLE_ENTRIES:
            self._forget()
        ids: list[int] = []
        ended: list[int] = []  # the token that ends at each byte not yet covered by ids
        state, moves, lengths = 0, self.moves, self.lengths
        for begin in range(0, len(piece), LOOKAHEAD):
            for byte in piece[begin : begin + LOOKAHEAD]:
                state, token, single = moves.get(state << 8 | byte) or self._move(state, byte)
                ended.append(token)
                if single:
                    if lengths[token] == len(ended):
                        ids.append(token)
                    else:
                        ids += self._tokens(ended, len(ended))
                    ended.clear()
            if ended and begin + LOOKAHEAD < len(piece):
                settled = self._settled(state, ended)
                ids += self._tokens(ended, settled)
                del ended[:settled]
        if ended:
            ids += self._tokens(ended, len(ended))
        return ids


class Encoder:
    """Encodes whole texts, remembering the short runs it has met.

    Texts are first cut where the split pattern cuts in any case, around runs
    without white space; only a run not met before is split further.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.runs = re.compile(rf" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+").findall
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def _encode_run(self, run: str) -> bytes:
        encode = self.transducer.encode
        # White space keeps its cut: what follows it isn't in sight here.
        pieces = [run] if run.isspace() else self.pieces(run)
        ids = array("i", [token for piece in pieces for token in encode(piece.encode())]).tobytes()
        if len(run) <= REMEMBERED_CHARS:
            if len(self.known) > TABLE_ENTRIES:
                self.known.clear()
            self.known[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as packed 32-bit integers."""
        known, new = self.known.get, self._encode_run
        return b"".join([known(run) or new(run) for run in self.runs(text)])


class StreamDecoder:
    """Turns token ids into text as they come.

    A token may end inside a character. The UTF-8 state machine holds such
    bytes back until the character is complete; bytes that can't become a
    character turn into U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def finish(self) -> str:
        """The text of bytes still held back; the decoder can then start a new text."""
        rest = self.machine.decode(b"", True)
        self.machine.reset()
        return rest


def _appended(schema: StructType, name: str, kind) -> StructType:
    return StructType([*(f for f in schema.fields if f.name != name), StructField(name, kind)])


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """`docs` with the text column replaced by an array of token ids.

    A null or empty text has no tokens. Special tokens are ordinary text. The
    ranks go to every task; a vocabulary's size doesn't depend on the corpus.
    All other columns stay, except one that already has the name `output`.
    """
    schema = _appended(StructType([f for f in docs.schema.fields if f.name != text]), output, ArrayType(IntegerType()))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [f.name for f in schema.fields[:-1]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            packed = [encoder.encode(value.as_py() or "") for value in batch.column(text)]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), ids], [*kept, output])

    return docs.select(*(F.col(f"`{name}`") for name in kept), F.col(f"`{text}`").cast("string")).mapInArrow(encode, schema)


def decode_tokens(
    encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """`encoded` with the text of its token ids appended; a null or empty array gives an empty text."""
    schema = _appended(encoded.schema, output, StringType())
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [f.name for f in schema.fields[:-1]]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamDecoder({rank: token for token, rank in shared.value.items()})
        for batch in batches:
            texts = [decoder.feed(value.values.to_numpy().tolist() if value.is_valid else ()) + decoder.finish() for value in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(texts, pa.string())], [*kept, output])

    return encoded.mapInArrow(decode, schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
