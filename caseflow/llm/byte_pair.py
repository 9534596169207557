"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the encoding of its bytes exactly when every two neighbouring tokens stay
apart if the pair alone is encoded. So a machine can read a text byte by byte. Its state holds
the ways in which the bytes so far can end: with a finished token or inside a longer one. A token
is emitted as soon as all of them agree on it, which takes a bounded lookahead, as no token is
longer than the longest of the vocabulary. States are made when a text first reaches them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import map_texts

# How byte_bpe vocabularies cut a text into pieces that are encoded separately.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# What a worker has worked out is dropped beyond these counts, at most about 250 MB together.
STATES_KEPT = 130_000
PIECES_KEPT = 400_000
NEIGHBOURS_KEPT = 300_000
SLICE = 1 << 18  # characters (decoding: tokens) handled at a time, for texts of any length


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (a base64 token and its rank in each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(text: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode by definition: join the neighbours of lowest rank, leftmost first, until none is left."""
    parts = [text[i : i + 1] for i in range(len(text))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


class State:
    """What can follow: `ways` are (trie node, last token, tokens not yet emitted)."""

    __slots__ = ("steps", "ways")

    def __init__(self, ways: tuple):
        self.ways = ways
        self.steps: dict[int, tuple[State, tuple[int, ...]]] = {}


class Transducer(dict):
    """Encodes pieces; as a dict it maps a piece to its ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}  # by 256 * node + byte
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(256 * node + byte, len(self.children) + 1)
            self.ends[node] = rank
        self.neighbours: dict[int, bool] = {}  # by left * 2**32 + right
        self.states: dict[tuple, State] = {}
        self._restart()

    def _restart(self) -> None:
        for state in self.states.values():
            state.steps.clear()  # states lead back to each other, which would keep them in memory
        self.start = State(((0, None, ()),))
        self.states = {self.start.ways: self.start}

    def _follows(self, left: int | None, right: int) -> bool:
        """Whether `right` may follow `left`: encoding both together gives just these two."""
        if left is None:
            return merge(self.tokens[right], self.ranks) == [right]
        pair = (left << 32) + right
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) >= NEIGHBOURS_KEPT:
                self.neighbours.clear()
            together = self.tokens[left] + self.tokens[right]
            known = self.neighbours[pair] = together not in self.ranks and merge(together, self.ranks) == [left, right]
        return known

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        ways = []
        for node, last, held in state.ways:
            if child := self.children.get(256 * node + byte):
                ways.append((child, last, held))
                token = self.ends.get(child)
                if token is not None and self._follows(last, token):
                    ways.append((0, token, (*held, token)))
        agreed = ways[0][2]
        for _, _, held in ways:
            while held[: len(agreed)] != agreed:
                agreed = agreed[:-1]
        key = tuple((node, last, held[len(agreed) :]) for node, last, held in ways) if agreed else tuple(ways)
        following = self.states.get(key)
        if following is None:
            following = self.states[key] = State(key)
        state.steps[byte] = step = (following, agreed)
        return step

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece, in one pass over its bytes."""
        if len(self.states) > STATES_KEPT:
            self._restart()
        state, ids = self.start, []
        for byte in piece:
            state, emitted = state.steps.get(byte) or self._step(state, byte)
            ids += emitted
        return ids + [token for node, _, held in state.ways if node == 0 for token in held]

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.encode(piece.encode()), "<u4").tobytes()
        if len(self) >= PIECES_KEPT:
            self.clear()
        if len(piece) <= 64:
            self[piece] = packed
        return packed


CUT = regex.compile(r"(?<=\S)(?=\s)")


def slices(text: str) -> Iterator[str]:
    """Cut a long text where white space begins, as no piece reaches across such a place."""
    start = 0
    while len(text) - start > SLICE and (cut := CUT.search(text, start + SLICE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, transducer: Transducer, pieces: regex.Pattern) -> bytes:
    """Ids of a text as packed little-endian 32-bit integers."""
    return b"".join(b"".join(map(transducer.__getitem__, pieces.findall(part))) for part in slices(text))


def decode_stream(ids: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of blocks of ids as they arrive; a character split between blocks waits for its end.

    Bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield machine.decode(b"".join(map(tokens.__getitem__, block.tolist())))
    yield machine.decode(b"", final=True)


@lru_cache(2)
def loaded(path: str, pattern: str) -> tuple[Transducer, regex.Pattern]:
    """The machine of a vocabulary, made once in each worker and kept with its states.

    Its many small objects live on, so searching them for garbage often would take most of the time.
    """
    gc.set_threshold(1_000_000, 50, 100)
    return Transducer(read_ranks(path)), regex.compile(pattern)


@lru_cache(2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each id, all that decoding needs of a vocabulary."""
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_documents(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids binary) for each row of `documents`: its whole text in packed 32-bit ids.

    A null or empty text has no ids. Other columns are ignored and repeated rows are kept. The
    rank file must be readable on each worker under `ranks_path`.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, pieces = loaded(ranks_path, pattern)
        for batch in batches:
            ids = [encode(text.as_py() or "", machine, pieces) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of encoded documents and of the texts that their ids decode to.

    Gives doc_id, n_tokens, ids_sha256 and decoded_sha256 (lowercase hex; the second of the text's
    UTF-8 bytes). Null ids count as none.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks_path)
        for batch in batches:
            rows = []
            for packed in batch["ids"]:
                ids, decoded = np.frombuffer(packed.as_py() or b"", "<u4"), hashlib.sha256()
                for text in decode_stream((ids[i : i + SLICE] for i in range(0, len(ids), SLICE)), tokens):
                    decoded.update(text.encode())
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            counts, ids_sha, text_sha = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
