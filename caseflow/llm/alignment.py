"""Align two tokenizers on the same texts: which tokens of the one stand for which of the other.

The tokens of both are ranges of one byte string. Each token points to the token farthest to the
right that shares a byte with it. Doubling these pointers leads every token to the last one of its
component, where tokens of both end together; that token names the group.

Neither tokenizer joins anything across a space that follows another character. So texts are cut
there, and each distinct piece is encoded and aligned once as long as a worker remembers it.
"""

from __future__ import annotations

import operator
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"  # files of the two vocabularies
PIECE = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*| +")
CUT = re.compile(r"(?<=\S)(?= )")
SLICE = 1 << 20  # characters handled at a time
REMEMBERED = 24 << 20  # characters of alignments that a worker keeps
NOTHING = (0, 0, "", b"")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself, or one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def groups_of(left_ends: np.ndarray, right_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each left and each right token, given where they end (rising, both to the same last byte)."""
    n = len(left_ends)
    to_right = n + np.searchsorted(right_ends, left_ends)
    reached = np.searchsorted(left_ends, right_ends)
    to_left = np.where(left_ends[reached] > right_ends, reached, n + np.arange(len(right_ends)))
    pointer = np.concatenate((to_right, to_left))
    while not np.array_equal(farther := pointer[pointer], pointer):
        pointer = farther
    _, number = np.unique(pointer, return_inverse=True)
    return number[:n], number[n:]


class Aligner:
    """Both tokenizers, all pairs of tokens that can end together, and the pieces aligned so far."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        import sentencepiece
        import tokenizers

        self.left = tokenizers.Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
        self.left.encode_special_tokens = True
        self.right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        letters = byte_letters()
        tokens = [self.left.id_to_token(i) for i in range(self.left.get_vocab_size())]
        self.left_bytes = [bytes(letters[c] for c in token) for token in tokens]
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.space = self.right.piece_to_id("▁")
        self.left_sizes, self.right_sizes = (np.array([len(token) for token in own]) for own in (self.left_bytes, self.right_bytes))
        self.written = [f"{i}{sign}" for i in range(max(len(self.left_bytes), len(self.right_bytes))) for sign in ",|;"]
        self.pairs = self._pairs()
        self.known: dict[str, tuple[int, int, str, bytes]] = {}
        self.size = 0

    def _pairs(self) -> np.ndarray:
        """Sorted codes of the pairs in which one token ends with the other: at most one for each byte of a token and id."""
        found, by_bytes = set(), ({}, {})
        for ids, own in zip(by_bytes, (self.left_bytes, self.right_bytes), strict=True):
            for i, token in enumerate(own):
                ids.setdefault(token, []).append(i)
        lefts, rights = by_bytes
        for token, ids in lefts.items():
            found.update((i << 32) + j for k in range(len(token)) for j in rights.get(token[k:], ()) for i in ids)
        for token, ids in rights.items():
            found.update((i << 32) + j for k in range(len(token)) for i in lefts.get(token[k:], ()) for j in ids)
        return np.array(sorted(found))

    def learn(self, pieces: Sequence[str]) -> None:
        """Encode and align new pieces, each beginning with the space that the right tokenizer adds."""
        lefts = [encoding.ids for encoding in self.left.encode_batch_fast(pieces, add_special_tokens=False)]
        rights = [ids or [self.space] for ids in self.right.encode([piece[1:] for piece in pieces], num_threads=1)]
        if not self._given_back(pieces, lefts, rights):
            same = [self._given_back(*([part] for part in row)) for row in zip(pieces, lefts, rights, strict=True)]
            self.known.update(dict.fromkeys(compress(pieces, map(operator.not_, same))))
            pieces, lefts, rights = (list(compress(part, same)) for part in (pieces, lefts, rights))
            if not pieces:
                return
        left, right = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (lefts, rights))
        groups = groups_of(np.cumsum(self.left_sizes[left]), np.cumsum(self.right_sizes[right]))
        last, other = (np.cumsum(np.bincount(own)) for own in groups)
        links = np.searchsorted(self.pairs, (left[last - 1] << 32) + right[other - 1]).astype("<i4").tobytes()
        # One string of all ids, each with the sign that follows it, is cut into the pieces' parts.
        signs = np.full(len(left) + len(right), 0)
        at = np.concatenate((np.arange(len(left)) + (other - np.diff(other, prepend=0))[groups[0]], np.arange(len(right)) + last[groups[1]]))
        signs[at[last - 1]], signs[at[len(left) + other - 1]] = 1, 2
        ids = np.empty(len(at), np.int64)
        ids[at] = np.concatenate((left, right))
        written = list(map(self.written.__getitem__, (3 * ids + signs).tolist()))
        sizes = zip(pieces, map(len, lefts), map(len, rights), strict=True)
        ends = np.searchsorted(last, np.cumsum(list(map(len, lefts)))) + 1
        start = done = 0
        for (piece, n_left, n_right), end in zip(sizes, ends.tolist(), strict=True):
            text = "".join(written[start : start + n_left + n_right])[:-1]
            self.known[piece] = n_left, n_right, text, links[4 * done : 4 * end]
            self.size += len(piece) + len(text)
            start, done = start + n_left + n_right, end

    def _given_back(self, pieces: Sequence[str], lefts: Sequence[list[int]], rights: Sequence[list[int]]) -> bool:
        """Whether the tokens of both sides are the bytes of the pieces."""
        whole = "".join(pieces).encode()
        sides = ((self.left_bytes, lefts), (self.right_bytes, rights))
        return all(b"".join(map(own.__getitem__, chain.from_iterable(ids))) == whole for own, ids in sides)

    def aligned(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """For each text token numbers of both, the groups as text and the links as places in `pairs`."""
        slices = [list(sliced(text)) for text in texts]
        for start, end in spans([sum(map(len, own)) for own in slices]):
            if self.size > REMEMBERED:
                self.known.clear()
                self.size = 0
            if end - start == 1:
                yield self._joined(slices[start])
                continue
            pieces = [PIECE.findall("".join(own)) for own in slices[start:end]]
            if new := set().union(*pieces).difference(self.known):
                self.learn(list(new))
            for own in pieces:
                yield self._found(own)

    def _found(self, pieces: list[str]) -> tuple[int, int, str, bytes]:
        found = [self.known[piece] for piece in pieces]
        if not found or None in found:
            return NOTHING
        lefts, rights, groups, links = zip(*found, strict=True)
        return sum(lefts), sum(rights), ";".join(groups), b"".join(links)

    def _joined(self, slices: list[str]) -> tuple[int, int, str, bytes]:
        """The alignment of a long text, slice by slice."""
        parts = []
        for own in slices:
            pieces = PIECE.findall(own)
            if new := set(pieces).difference(self.known):
                self.learn(list(new))
            parts.append(self._found(pieces))
        if not parts or NOTHING in parts:
            return NOTHING
        lefts, rights, groups, links = zip(*parts, strict=True)
        return sum(lefts), sum(rights), ";".join(groups), b"".join(links)


def sliced(text: str | None) -> Iterator[str]:
    """A text with the space that both tokenizers see before it, cut where neither joins anything."""
    text, start = " " + text if text else "", 0
    while start < len(text):
        cut = CUT.search(text, start + SLICE) if len(text) - start > SLICE else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def spans(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Runs of successive texts of SLICE characters together at most, or one longer text."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > SLICE:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


@lru_cache(1)
def loaded(folder: str) -> Aligner:
    """The tokenizers of a folder, read once in each worker."""
    return Aligner(folder)


def aligned(documents: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_a, n_b, groups, links) for each row of `documents` (doc_id, text).

    `groups` lists the groups of tokens that stand for the same bytes, as `a1,a2|b1;a3|b2,b3` with
    the ids of the byte-level tokenizer first. `links` has, for each group, the pair of tokens that
    end it, as a 32-bit place in the sorted list of possible pairs. A text that is null or empty,
    or that the tokens of either do not give back unchanged, has no tokens and empty lists. Rows
    are kept as they are; other columns are ignored. Each worker must be able to read the
    vocabularies in `folder`.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                own = batch.slice(start, 256)
                rows = list(aligner.aligned(own["text"].to_pylist()))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch([own["doc_id"], *columns], ["doc_id", "n_a", "n_b", "groups", "links"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, links binary")


def pair_counts(alignments: DataFrame, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """How often each possible pair is linked in all `alignments` (links), and whether no pair with the same right token is more frequent.

    What reaches the driver is bounded by the vocabularies: one number for each pair that can end
    together, about 300,000 for the usual ones.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(loaded(folder).pairs), np.int64)
        for batch in batches:
            links = batch["links"].cast(pa.large_binary())
            _, bounds, data = links.buffers()
            first, last = np.frombuffer(bounds, np.int64)[[links.offset, links.offset + len(links)]]
            totals += np.bincount(np.frombuffer(data or b"", "<i4", (last - first) // 4, first), minlength=len(totals))
        pair = np.flatnonzero(totals)
        yield pa.record_batch([pair, totals[pair]], ["pair", "n"])

    pairs = loaded(folder).pairs
    found = alignments.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(pairs), np.int64)
    counts[found["pair"]] = found["n"]
    right = pairs & 0xFFFFFFFF
    most = np.zeros(right.max() + 1, np.int64)
    np.maximum.at(most, right, counts)
    return counts, counts == most[right]


def with_link_counts(alignments: DataFrame, folder: str) -> DataFrame:
    """Add n_links, n_best and count_sum to `alignments`, which must be stored, as it is read twice.

    n_best counts the links that are the most frequent ones of their right token in all rows, ties
    included; count_sum adds up how frequent each link is. Columns with these names are replaced,
    `links` is dropped.
    """
    counts, best = pair_counts(alignments, folder)
    kept = [field for field in alignments.schema.fields if field.name not in ("links", "n_links", "n_best", "count_sum")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(value.as_buffer(), "<i4") for value in batch["links"]]
            added = [[len(own) for own in links], [int(best[own].sum()) for own in links], [int(counts[own].sum()) for own in links]]
            columns = [batch[field.name] for field in kept] + [pa.array(column, pa.int64()) for column in added]
            yield pa.record_batch(columns, [field.name for field in kept] + ["n_links", "n_best", "count_sum"])

    schema = ", ".join([f"`{field.name}` {field.dataType.simpleString()}" for field in kept] + ["n_links long, n_best long, count_sum long"])
    return alignments.select(*(f"`{field.name}`" for field in kept), "links").mapInArrow(run, schema)
