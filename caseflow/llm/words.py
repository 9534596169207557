"""Word hashes of whole Arrow batches, computed on the bytes with numpy.

A word's hash is a polynomial in its bytes modulo 2**64. Differences of one running sum give the
hashes of all words at once, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE = 1 << 20  # bytes hashed at a time; bounds the working memory for any text length
PART = 2 << 20  # bytes of text that an operator turns into arrays at a time
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
WINDOW = 5  # words in a shingle


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser of shifts and products)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE + 1, base % 2**64, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


FOLDED = np.arange(256, dtype=np.uint64)
FOLDED[65:91] += np.uint64(32)  # A-Z count as a-z
CODES = mix(FOLDED + np.uint64(1))
CASED_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_TABLES: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of the base and of its inverse, made once in each worker."""
    if not _TABLES:
        _TABLES.extend((_powers(BASE), _powers(pow(BASE, -1, 2**64))))
    return _TABLES


def map_texts(rows: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """`mapInArrow` over rows with a column `text`, in batches of bounded size whatever the texts' lengths.

    This also sets how many bytes Spark hands to a worker at a time, for the rest of the session.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 * PART))
    return rows.mapInArrow(lambda batches: run(in_parts(batches)), schema)


def in_parts(batches: Iterable[pa.RecordBatch], most: int = PART) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts have `most` bytes together, or are one longer text each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts and ends in them. Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans(solid: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of solid bytes; a run never crosses from one text to the next."""
    edges = bounds[(bounds > 0) & (bounds < len(solid))]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[edges] = solid[edges]
    closes[:-1] &= ~solid[1:]
    closes[edges - 1] = solid[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = CODES) -> np.ndarray:
    """A 64-bit hash of each span, blind to the case of A-Z unless `letters` are CASED_CODES."""
    powers, inverses = _power_tables()
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        base = int(starts[k])
        if ends[k] - base > PIECE:
            parts = ((letters[data[i : min(i + PIECE, ends[k])]], i - base) for i in range(base, int(ends[k]), PIECE))
            out[k] = sum(int((codes * powers[: len(codes)]).sum()) * pow(BASE, shift, 2**64) for codes, shift in parts) % 2**64
            k += 1
            continue
        last = int(np.searchsorted(ends, base + PIECE, "right"))
        codes = letters[data[base : ends[last - 1]]]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers[: len(codes)])))
        at = starts[k:last] - base
        out[k:last] = (sums[ends[k:last] - base] - sums[at]) * inverses[at]
        k = last
    return mix(out)


def word_hashes(column: pa.Array, letters: np.ndarray = CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the bounds of each text's words among them."""
    data, bounds = text_bytes(column)
    starts, ends = spans(~SPACES[data], bounds)
    return span_hashes(data, starts, ends, letters), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` successive words."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : k + count]
    return mix(total)


def shingle_sets(column: pa.Array):
    """For each text the sorted distinct hashes of its five-word shingles.

    A shorter text has its whole word sequence as its only shingle, one without words has none.
    """
    words, bounds = word_hashes(column)
    windows = window_hashes(words, WINDOW)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= WINDOW:
            found = np.sort(windows[first : last - WINDOW + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield window_hashes(words[first:last], int(last - first)) if last > first else words[:0]
