"""Cut passages that occur more than once in a corpus, wherever they begin and end.

Runs of 35 words are the edges of a de Bruijn graph: each leads from its first 34 words to its last
34. Neighbouring edges of a text that share their anchor, the 10 words in them with the lowest
hash, form a path and travel as one row. If all occurrences of an anchor lie on the same path,
nothing branches there, and one join settles all its edges. Only where paths branch, at the ends of
a repeated passage or around an edited word, are single edges counted. What was found leads back to
its source coordinates (row, first word, number of words), where the words are cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import BASE, CASED_CODES, in_parts, mix, word_hashes
from caseflow.sources.storage import stored

LENGTH = 35  # words in an edge
ANCHOR = 10
ROW = ["doc_id", "code"]  # rows that share their doc_id are told apart by their text


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` successive words, put together from runs of 1, 2, 4 ... words."""
    total, done, block, size = np.zeros(len(words) + 1, np.uint64), 0, words, 1
    while size <= width:
        factor = np.uint64(pow(BASE, size, 2**64))
        if width & size:
            count = max(0, len(words) - done - size + 1)
            total = total[:count] * factor + block[done : done + count]
            done += size
        block = block[:-size] * factor + block[size:]
        size *= 2
    return mix(total)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest of each `width` successive values, the first if several tie."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        shift = min(reach, width - reach)
        left, right = best[:-shift], best[shift:]
        best = np.where(values[right] < values[left], right, left)
        reach += shift
    return best


@dataclass
class Paths:
    """Paths of a column of texts: row, first word, anchor, hash of the whole path, and its edges' bounds in `edges`."""

    rows: np.ndarray
    first: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray


def paths_of(column: pa.Array) -> Paths | None:
    """All edges of each text, as paths; None if no text is long enough."""
    words, texts = word_hashes(column, CASED_CODES)
    ends = np.repeat(texts[1:], np.diff(texts))
    starts = np.flatnonzero(np.arange(len(words)) + LENGTH <= ends)
    if not len(starts):
        return None
    anchors = run_hashes(words, ANCHOR)
    anchor = lowest(anchors, LENGTH - ANCHOR + 1)[starts]
    edges = run_hashes(words, LENGTH)[starts]
    bounds = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1, [len(starts)]))
    first, last = bounds[:-1], bounds[1:] - 1
    rows = np.searchsorted(texts, starts[first], "right") - 1
    # The first and the last edge overlap, so together with their distance they tell the whole path.
    hashes = mix(edges[first] * np.uint64(BASE) + edges[last] + (last - first).astype(np.uint64))
    return Paths(rows, starts[first] - texts[rows], anchors[anchor[first]], hashes, bounds, edges)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, code, spans) of the rows with repeated words; `spans` lists (first, n_edges) in no order.

    `documents` has doc_id, code (a hash of the text) and text. Each span stands for `n_edges` edges from word `first` on,
    all of which occur somewhere else too. What is gathered for a row is bounded by its own length.
    """

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            if found := paths_of(batch["text"]):
                yield pa.record_batch([found.anchors.view(np.int64), found.hashes.view(np.int64)], ["anchor", "path"])

    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            if found := paths_of(batch["text"]):
                # Within an anchor's paths 32 bits tell edges apart.
                edges = pa.ListArray.from_arrays(found.bounds.astype(np.int32), (found.edges >> np.uint64(32)).astype(np.uint32).view(np.int32))
                source = [batch[name].take(pa.array(found.rows)) for name in ROW]
                yield pa.record_batch([*source, found.first.astype(np.int32), found.anchors.view(np.int64), edges], [*ROW, "first", "anchor", "edges"])

    texts = documents.where(F.octet_length("text") >= 2 * LENGTH - 1)
    anchors = texts.select("text").mapInArrow(ends, "anchor long, path long").groupBy("anchor")
    counted = anchors.agg(F.count("*").alias("n"), (F.min("path") == F.max("path")).alias("alike")).where("n > 1")
    schema = "doc_id long, code int, first int, anchor long, edges array<int>"
    # Stored, so that Spark can split the rows of a frequent anchor over many tasks.
    found = stored(texts.select(*ROW, "text").mapInArrow(paths, schema).join(stored(counted.select("anchor", "alike")), "anchor"))
    whole = found.where("alike").select(*ROW, "first", F.size("edges").alias("n_edges"))
    single = found.where("not alike").select(*ROW, "anchor", "first", F.posexplode("edges").alias("at", "edge"))
    common = stored(single.groupBy("anchor", "edge").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "edge"))
    ones = single.join(common, ["anchor", "edge"]).select(*ROW, (F.col("first") + F.col("at")).alias("first"), F.lit(1).alias("n_edges"))
    return whole.union(ones).groupBy(*ROW).agg(F.collect_list(F.struct("first", "n_edges")).alias("spans"))


def kept_words(words: list[bytes], spans: np.ndarray) -> Iterator[bytes]:
    """The words that no span covers; `spans` holds first word and number of edges in turn."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, spans[::2], 1)
    np.add.at(change, spans[::2] + spans[1::2] + LENGTH - 1, -1)
    return compress(words, np.cumsum(change[:-1]) == 0)


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for each row of `documents` (doc_id, text).

    Words are runs without ASCII white space, compared as they are. A word goes if it lies in 35
    successive words of its text that also stand anywhere else, be it in the same text; all
    occurrences go, the first included. The others stay, joined by one space. A null text counts as
    empty. Rows that are repeated are copies of each other and lose what they have in common. Other
    columns are ignored.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts, sizes, removed = [], [], []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                kept = words
                if spans.is_valid:
                    kept = list(kept_words(words, np.concatenate([part.to_numpy() for part in spans.values.flatten()]).reshape(2, -1).T.ravel()))
                texts.append(b" ".join(kept))
                sizes.append(len(words))
                removed.append(len(words) - len(kept))
            columns = [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])

    rows = documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("code"), "text")
    spans = repeated_spans(rows).withColumnRenamed("doc_id", "id").withColumnRenamed("code", "own")
    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("code") == F.col("own")), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
