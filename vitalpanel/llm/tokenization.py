"""Byte-level BPE encoding and decoding of text columns.

The merge ranks are compiled into a finite-state transducer. Its nondeterministic form guesses where
each token begins and walks the vocabulary's byte trie. The transducer is made deterministic state by
state, as texts demand: a state is the set of trie nodes that the live guesses have reached. For every place
where a live guess began, the transducer remembers the token that ends there; a token is accepted only if merging would
keep it apart from that one, and then a single reading of every prefix survives. Tokens on which all live guesses agree are
emitted; no guess is longer than the longest token, so output lags the input by a bounded number of bytes.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of neighbouring tokens whose border is remembered.
MAX_BORDERS = 500_000
#: Bytes read between two looks for tokens that can be emitted.
LOOK = 1_024
MAX_PIECES = 200_000
ROWS_AT_ONCE = 256
_ROOT = 0


def parse_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


class Transducer:
    """Encodes pieces of text, given as bytes, into token ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        self.depth = [0]
        for i, token in enumerate(tokens):
            node = _ROOT
            for depth, byte in enumerate(token, start=1):
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.token_at.append(-1)
                    self.depth.append(depth)
            self.token_at[node] = i
        self.halves: dict[bytes, list[bytes]] = {}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self.lengths = [len(token) for token in tokens]
        self.states = {(_ROOT,): 0}
        self.live = [(_ROOT,)]
        #: For each state and byte: the tokens that may end there, longest first, and the next state.
        self.steps: list[dict[int, tuple[tuple[tuple[int, int, dict[int, bool]], ...], int]]] = [{}]
        self.borders: dict[int, dict[int, bool]] = {}
        self.known_borders = 0

    def merged(self, piece: bytes, least: int = 1) -> list[bytes]:
        """The piece's tokens by the definition: join the pair of lowest rank until none, or ``least`` parts, are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > least:
            rank, at = min((self.rank.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.tokens):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, last: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at a token's end (or start) while it is merged, each with the rank that ends it."""
        known = self.edges.get((token, last))
        if known is None:
            piece, until, known = self.tokens[token], len(self.tokens), []
            while True:
                known.insert(0, (piece, until))
                if len(piece) == 1:
                    break
                until = self.rank[piece]
                if piece not in self.halves:
                    self.halves[piece] = self.merged(piece, 2)
                piece = self.halves[piece][-1 if last else 0]
            self.edges[token, last] = known
        return known

    def _follows(self, previous: int, token: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged: no pair across the border comes up before its
        parts are merged away. Of equal ranks, the pair further left is merged first. ``previous`` -1 stands for none."""
        if previous < 0:
            return True
        left, right = self._edge(previous, True), self._edge(token, False)
        i = j = 0
        while True:
            (before, left_until), (after, right_until) = left[i], right[j]
            across = self.rank.get(before + after, len(self.tokens))
            if across < left_until and across <= right_until and across < len(self.tokens):
                return False
            if left_until == right_until == len(self.tokens):
                return True
            if left_until <= right_until:
                i += 1
            if right_until <= left_until:
                j += 1

    def _make_step(self, state: int, byte: int) -> tuple[tuple[tuple[int, int, dict[int, bool]], ...], int]:
        """Determinise one step: the tokens that may end with this byte and the next state."""
        reached = [child for node in self.live[state] if (child := self.children[node].get(byte)) is not None]
        ending = tuple((self.lengths[token], token, self.borders.setdefault(token, {}))
                       for node in reached if (token := self.token_at[node]) >= 0)
        live = (*[node for node in reached if self.children[node]], _ROOT)
        target = self.states.setdefault(live, len(self.live))
        if target == len(self.live):
            self.live.append(live)
            self.steps.append({})
        step = self.steps[state][byte] = (ending, target)
        return step

    def _accepts(self, previous: int, token: int, known: dict[int, bool]) -> bool:
        """``_follows``, remembered in ``known``."""
        if self.known_borders >= MAX_BORDERS:
            for border in self.borders.values():
                border.clear()
            self.known_borders = 0
        self.known_borders += 1
        known[previous] = apart = self._follows(previous, token)
        return apart

    def _path(self, last: list[int], end: int) -> list[int]:
        """The tokens that lead to a position."""
        path = []
        while end:
            path.append(last[end])
            end -= self.lengths[last[end]]
        return path[::-1]

    def _agreed(self, last: list[int], state: int) -> int:
        """The last position that every live guess's tokens pass."""
        open_ends = {len(last) - 1 - self.depth[node] for node in self.live[state]}
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(end - self.lengths[last[end]])
        return open_ends.pop()

    def stream(self, piece: Iterable[int]) -> Iterator[int]:
        """Token ids of one piece, each soon after the following bytes can't change it."""
        state, steps = 0, self.steps
        last, look = [-1], LOOK  # the token that ends at each position not yet emitted
        for byte in piece:
            ending, state = steps[state].get(byte) or self._make_step(state, byte)
            for length, token, known in ending:
                previous = last[-length]
                apart = known.get(previous)
                if apart or apart is None and self._accepts(previous, token, known):
                    last.append(token)
                    break
            if len(last) > look:
                agreed = self._agreed(last, state)
                yield from self._path(last, agreed)
                del last[:agreed]
                look = 2 * len(last) + LOOK
        yield from self._path(last, len(last) - 1)

    def encode(self, piece: bytes) -> list[int]:
        whole = self.rank.get(piece)
        return list(self.stream(piece)) if whole is None else [whole]


class PieceCache(dict):
    """Packed token ids of pieces seen lately."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.transducer.encode(piece.encode()), np.int32).tobytes()
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def _piece_cache(content: bytes) -> PieceCache:
    return PieceCache(Transducer(parse_ranks(content)))


@lru_cache(maxsize=2)
def _token_table(content: bytes) -> list[bytes]:
    return parse_ranks(content)


def decode_stream(tokens: list[bytes], ids: Iterable[int], chunk: int = 65_536) -> Iterator[str]:
    """Text of a stream of ids in chunks; a character split between chunks comes out whole in the later one.

    Bytes that are no UTF-8 come out as U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    pending: list[bytes] = []
    for token in map(tokens.__getitem__, ids):
        pending.append(token)
        if len(pending) == chunk:
            yield machine.decode(b"".join(pending))
            pending.clear()
    yield machine.decode(b"".join(pending), final=True)


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches, so that only a few texts and their tokens are held as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _without(df: DataFrame, column: str, *added: T.StructField) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name not in {column, *(a.name for a in added)}] + list(added))


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", out_col: str = "tokens",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace a text column by the array of its token ids. ``ranks`` is the content of a rank file.

    Each match of ``pattern`` is encoded by itself. A null or empty text has no tokens. An existing column
    named ``out_col`` is replaced.
    """
    schema = _without(docs, text_col, T.StructField(out_col, T.ArrayType(T.IntegerType(), False)))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, split = _piece_cache(shared.value), regex.compile(pattern)
        for batch in _in_slices(batches):
            packed = [b"".join(map(cache.__getitem__, split.findall(text or ""))) for text in batch.column(text_col).to_pylist()]
            ends = np.zeros(len(packed) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=ends[1:])
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            columns = [batch.column(f.name) for f in schema.fields[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), ids)], names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, ranks: bytes, tokens_col: str = "tokens", out_col: str = "text") -> DataFrame:
    """Add the text of a token column; null tokens give null."""
    schema = _without(encoded, "", T.StructField(out_col, T.StringType()))
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_table(shared.value)
        for batch in _in_slices(batches):
            texts = [None if not ids.is_valid else "".join(decode_stream(tokens, ids.values.to_numpy().tolist()))
                     for ids in batch.column(tokens_col)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in schema.fields[:-1]], pa.array(texts, pa.string())],
                                             names=schema.names)

    return encoded.mapInArrow(decode, schema)
