"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern and every piece is encoded by itself. The tokens that can
start at each byte of a piece come from one pass of an Aho-Corasick automaton (over Latin-1
text, in which every byte is one character). Encoding then walks from the longest token on
and steps back where two neighbours can't stand side by side: two tokens are compatible if
merging their joint bytes by rank gives just these two. A sequence whose neighbours are all
compatible is the very one that the merges produce, so the result is exact, and a byte that
turned out a dead end is never tried again, so the work grows linearly with the piece.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.llm.batches import bound_text_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces and checked pairs that a task remembers before it starts afresh.
REMEMBERED = 100_000
REMEMBERED_PAIRS = 250_000


class BytePairEncoder(dict):
    """Maps a piece of text to its token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks, self.pieces = ranks, regex.compile(pattern).findall
        self.tokens = tokens_by_rank(ranks)
        self.compatible: dict[int, bool] = {}
        self.older: dict[str, bytes] = {}
        self.widest = max(map(len, ranks), default=1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.merged(token) == [rank]:  # merging must be able to produce it
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()

    def merged(self, data: bytes) -> list[int]:
        """Merge the lowest-ranking neighbours until none can be merged; for short inputs."""
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = self.ranks
        while len(parts) > 1:
            best, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks) * 2), i) for i in range(len(parts) - 1))
            if best == len(ranks) * 2:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) > REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[pair] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        text = data.decode("latin-1")
        # Taking the longest token each time is right for many pieces.
        path = [rank for _, (rank, _) in self.automaton.iter_long(text)]
        if all(map(self.fits, path, path[1:])):
            return path
        return self.walk_back(text)

    def longest(self, text: str, at: int) -> int:
        """No token longer than this starts at ``at``."""
        return self.automaton.longest_prefix(text[at : at + self.widest])

    def walk_back(self, text: str) -> list[int]:
        path, dead, at, length = [], set(), 0, self.longest(text, 0)
        while at < len(text):
            while length:
                rank, _ = self.automaton.get(text[at : at + length], (None, 0))
                if rank is not None and at + length not in dead and (not path or self.fits(path[-1][1], rank)):
                    path.append((at, rank))
                    at += length
                    length = self.longest(text, at)
                    break
                length -= 1
            else:
                dead.add(at)
                start, _ = path.pop()
                at, length = start, at - start - 1
        return [rank for _, rank in path]

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            path = self.encode_piece(piece.encode())
            packed = pack(f"<{len(path)}I", *path)
        self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.older = self.copy()
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces(text)))


def tokens_by_rank(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def decode_ids(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base-64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_ENCODERS: dict[int, BytePairEncoder] = {}


def _encoder(shared) -> BytePairEncoder:
    """One encoder for each worker process and rank table, kept between tasks."""
    if shared.value[0] not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[shared.value[0]] = BytePairEncoder(*shared.value[1:])
    return _ENCODERS[shared.value[0]]


class BpeTokenizer:
    """Encoding and decoding as columns, for one rank table."""

    def __init__(self, spark, ranks: dict[bytes, int], pattern: str = PATTERN):
        bound_text_batches(spark)
        identity = hash((pattern, *sorted(ranks.items(), key=lambda item: item[1])))
        self._shared = spark.sparkContext.broadcast((identity, ranks, pattern))

    def encoded(self, text: str | Column) -> Column:
        """The token ids of each text as packed little-endian unsigned 32-bit integers."""
        shared = self._shared

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(shared)
            for texts in batches:
                yield pa.array([encoder.encode(text.as_py() or "") for text in texts], pa.binary())

        return encode(text)

    def decoded(self, packed: str | Column) -> Column:
        """The bytes that packed token ids stand for."""
        shared = self._shared

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = tokens_by_rank(shared.value[1])
            for ids in batches:
                yield pa.array([decode_ids(x.as_py() or b"", tokens) for x in ids], pa.binary())

        return decode(packed)

    def round_trip(self, text: str | Column) -> Column:
        """A struct of each text's packed ``ids`` and the bytes ``decoded`` from them, in one pass."""
        shared = self._shared

        @F.arrow_udf("ids binary, decoded binary")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(shared)
            for texts in batches:
                ids = [encoder.encode(text.as_py() or "") for text in texts]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array([decode_ids(x, encoder.tokens) for x in ids], pa.binary())], ["ids", "decoded"])

        return both(text)
