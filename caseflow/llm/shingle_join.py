"""Exact Jaccard join of documents on their five-word shingles, at a similarity of 0.8 or more.

Documents become sets of shingle hashes; equal sets become one. The hash range is cut into as many
sections as a set's size class asks for. Two sets that are similar enough differ in at most a
quarter of their size, so among the first `size / 4 + 1` filled sections of either at least one is
the same in both. Sets that share a section, and only those, are compared.

Within such a block no list of all pairs is made. First a few members are compared with all others;
that joins large groups of near copies. Blocks whose other members still lie in several components
are searched with an R-tree over count vectors: the shingles of a set, counted by group of hashes, make
a point, and the sum of the smaller coordinates of two points bounds the sets' overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caseflow.operators.components import connected
from caseflow.sources.storage import stored, temporary_tables
from caseflow.llm.words import map_texts, mix, shingle_sets

GROUPS = 256  # coordinates of a count vector; each counts up to 65,535
STARS = 3  # members of each block that are compared with all others before the search
TILE = 2048  # sets of a block that one task holds on either side of the search
LEAF, FAN = 16, 8
SMALL = 32  # sets below this size share one class
WORDS, WORD_BITS = 1 << 18, 63  # size of the bitmap of wanted documents
PARTS = 8  # steps at most in which pairs are verified
PARTNERS = 16  # pairs for each set, on average, that one step verifies


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit value for a set of shingles."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def size_class(size: int) -> int:
    """Classes double in size from SMALL on."""
    return max(0, size // SMALL).bit_length()


def sections(shingles: np.ndarray, level: int) -> np.ndarray:
    """Keys of the first filled sections of a sorted set, cut as the size class `level` asks for."""
    count = 256 if level == 0 else int(0.35 * SMALL * 2**level) + 4
    section = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], section[1:] != section[:-1])))
    keys = np.add.reduceat(mix(shingles), starts) + section[starts] * np.uint64(64) + np.uint64(level)
    return mix(keys[: len(shingles) // 4 + 1]).view(np.int64)


def summaries(documents: DataFrame) -> DataFrame:
    """(doc_id, set, n_shingles, counts) for each document; set is null where there is no word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"]):
                counts = np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=GROUPS)
                rows.append((set_id(found) if len(found) else None, len(found), counts.astype("<u2").tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "set", "n_shingles", "counts"])

    schema = "doc_id long, set long, n_shingles long, counts binary"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, schema)


def section_keys(documents: DataFrame) -> DataFrame:
    """(block, set): the sections by which each set can meet similar ones. Sets may repeat."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lately: set[int] = set()
        for batch in batches:
            blocks, sets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for found in shingle_sets(batch["text"]):
                if not len(found) or (own := set_id(found)) in lately:
                    continue
                lately.add(own)
                # A partner may be a quarter larger and so belong to the next class.
                for level in {size_class(len(found)), size_class(len(found) * 5 // 4)}:
                    blocks.append(sections(found, level))
                    sets.append(np.full(len(blocks[-1]), own))
            if len(lately) > 1_000_000:
                lately.clear()
            yield pa.record_batch([np.concatenate(blocks), np.concatenate(sets)], ["block", "set"])

    return map_texts(documents.select("text"), run, "block long, set long")


def shared_blocks(keys: DataFrame) -> DataFrame:
    """The distinct rows of `keys` whose block holds two sets or more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)  # the last row, whose successor is not known yet
        joined = False  # whether a row of the same block came before it
        for batch in batches:
            rows = np.concatenate((held, np.stack([batch["block"].to_numpy(), batch["set"].to_numpy()])), axis=1)
            rows = rows[:, np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)))]
            like_next = rows[0, :-1] == rows[0, 1:]
            like_last = np.concatenate(([joined], like_next))
            kept = rows[:, :-1][:, like_next | like_last[:-1]]
            held, joined = rows[:, -1:], bool(like_last[-1])
            yield pa.record_batch([kept[0], kept[1]], ["block", "set"])
        if joined:
            yield pa.record_batch([held[0], held[1]], ["block", "set"])

    return keys.repartition("block").sortWithinPartitions("block", "set").mapInArrow(run, "block long, set long")


def shingles_of(documents: DataFrame) -> DataFrame:
    """(set, shingles, brief) of each text: its id, and its sorted hashes as bytes, whole and cut to 16 bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found for found in shingle_sets(batch["text"]) if len(found)]
            ids = pa.array([set_id(found) for found in sets], pa.int64())
            whole = pa.array([found.tobytes() for found in sets], pa.binary())
            brief = pa.array([(found >> np.uint64(48)).astype("<u2").tobytes() for found in sets], pa.binary())
            yield pa.record_batch([ids, whole, brief], ["set", "shingles", "brief"])

    return map_texts(documents.select("text"), run, "set long, shingles binary, brief binary")


def numbered(brief: np.ndarray) -> np.ndarray:
    """Sorted 16-bit values made distinct: each with its place among equal ones."""
    return (brief.astype(np.uint64) << np.uint64(32)) + (np.arange(len(brief)) - np.searchsorted(brief, brief)).astype(np.uint64)


def vectors(column: pa.Array) -> np.ndarray:
    """Count vectors (rows) from their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, GROUPS)


def may_be_similar(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the smaller coordinates of two points add up to the overlap that 0.8 asks for.

    That is four ninths of both sizes together.
    """
    return 9 * np.minimum(left, right).sum(axis=1, dtype=np.int64) >= 4 * sizes


def bounded(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that pass the bound of their count vectors.

    It also asks that neither set is more than a quarter larger. That is looked up first, as a size
    takes far fewer bytes through a shuffle than a vector.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                left, right = vectors(part["own"]), vectors(part["other"])
                sizes = left.sum(axis=1, dtype=np.int64) + right.sum(axis=1, dtype=np.int64)
                mask = pa.array(may_be_similar(left, right, sizes))
                yield pa.record_batch([part["a"].filter(mask), part["b"].filter(mask)], ["a", "b"])

    sizes = sets.select("set", "n_shingles")
    sized = pairs.join(sizes.toDF("a", "size"), "a").join(sizes.toDF("b", "other_size"), "b")
    near = sized.where(5 * F.least("size", "other_size") >= 4 * F.greatest("size", "other_size")).select("a", "b")
    own = sets.select(F.col("set").alias("a"), F.col("counts").alias("own"))
    other = sets.select(F.col("set").alias("b"), F.col("counts").alias("other"))
    return near.join(other, "b").join(own, "a").select("a", "b", "own", "other").mapInArrow(run, "a long, b long")


def similar(pairs: DataFrame, sets: DataFrame, brief: bool = False) -> DataFrame:
    """The pairs (a, b) of set ids whose sets have a Jaccard similarity of 0.8 or more.

    With `brief`, hashes are compared by 16 bits. That takes a quarter of the bytes, loses no pair
    and may keep a few others.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for own, other in zip(batch["own"], batch["other"], strict=True):
                if brief:
                    left, right = (numbered(np.frombuffer(x.as_buffer(), "<u2")) for x in (own, other))
                else:
                    left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, other))
                both = np.concatenate((left, right))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= 80 * (len(both) - common))
            mask = pa.array(kept, pa.bool_())
            yield pa.record_batch([batch["a"].filter(mask), batch["b"].filter(mask)], ["a", "b"])

    hashes = F.col("brief" if brief else "shingles")
    own = sets.select(F.col("set").alias("a"), hashes.alias("own"))
    other = sets.select(F.col("set").alias("b"), hashes.alias("other"))
    return pairs.join(own, "a").join(other, "b").select("a", "b", "own", "other").mapInArrow(run, "a long, b long")


def tree_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Index pairs of two lists of count vectors whose bound allows a similarity of 0.8.

    Vectors lie in boxes of an R-tree, packed in the order of their sizes. A box stands for the
    largest coordinates and the smallest size in it, so a pair of boxes that fails the bound
    holds no pair that passes it.
    """

    def build(points: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        sizes = points.sum(axis=1, dtype=np.int64)
        order = np.lexsort((points.argmax(axis=1), sizes))
        levels = [(points[order], sizes[order])]
        for fan in [LEAF] + [FAN] * 20:
            tops, least = levels[-1]
            if len(tops) == 1:
                break
            starts = np.arange(0, len(tops), fan)
            levels.append((np.maximum.reduceat(tops, starts), np.minimum.reduceat(least, starts)))
        return order, levels

    (order, levels), (other_order, other_levels) = build(left), build(right)
    depth = max(len(levels), len(other_levels))
    for tree in (levels, other_levels):
        tree.extend([tree[-1]] * (depth - len(tree)))
    pairs = np.array([[0, 0]])
    for depth in range(depth - 1, -1, -1):
        (tops, least), (other_tops, other_least) = levels[depth], other_levels[depth]
        passed = [
            may_be_similar(tops[part[:, 0]], other_tops[part[:, 1]], least[part[:, 0]] + other_least[part[:, 1]])
            for part in np.array_split(pairs, len(pairs) // 8192 + 1)
        ]
        pairs = pairs[np.concatenate(passed)]
        if depth:
            pairs = _children(pairs, levels, other_levels, depth)
    return np.stack((order[pairs[:, 0]], other_order[pairs[:, 1]]), axis=1)


def _children(pairs: np.ndarray, levels: list, other_levels: list, depth: int) -> np.ndarray:
    """All pairs of the boxes or points right below each pair of boxes."""
    sides = []
    for tree, column in ((levels, pairs[:, 0]), (other_levels, pairs[:, 1])):
        below, here = len(tree[depth - 1][0]), len(tree[depth][0])
        fan = 1 if below == here else LEAF if depth == 1 else FAN
        sides.append((column[:, None] * fan + np.arange(fan), below))
    (own, own_count), (other, other_count) = sides
    grid = np.stack(np.broadcast_arrays(own[:, :, None], other[:, None, :]), axis=-1).reshape(-1, 2)
    return grid[(grid[:, 0] < own_count) & (grid[:, 1] < other_count)]


def marked_rows(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The `rows` whose whole number `key` is in the stored table `wanted`, and few others.

    A bitmap of bounded size tells them apart, so that not all rows are shuffled.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(WORDS * WORD_BITS))
    bit = F.pmod(place, F.lit(WORD_BITS)).cast("int")
    words = wanted.select(F.floor(place / WORD_BITS).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("own"))
    bitmap = words.groupBy("word").agg(F.bit_or("own").alias("bits"))
    marked = (F.floor(place / WORD_BITS) == F.col("word")) & (F.getbit("bits", bit) == 1)
    return rows.join(F.broadcast(bitmap), marked, "left_semi")


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text) of the `documents` whose doc_id is in the stored table `wanted`."""
    return marked_rows(documents.select("doc_id", "text"), "doc_id", wanted).join(wanted, "doc_id", "left_semi")


def _joined(pairs: DataFrame, documents: DataFrame, points: DataFrame, links: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Links that hold the components of `links` and of all links among the stored `pairs` together, and their labels.

    Only the texts of these sets are fetched. A pair takes the shingles of a set through a shuffle.
    So pairs are first compared by short hashes, and whole ones are shuffled only for sets with a pair
    left. Where there are very many pairs for each set, they are verified in parts. Each part leaves out
    the pairs that those before it have joined.
    """
    sets = stored(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct())
    chosen = stored(points.select("set", "doc_id").join(sets, "set").select("doc_id"))
    shingles = stored(shingles_of(texts_of(documents, chosen).dropDuplicates(["doc_id", "text"])))
    pairs = stored(similar(pairs, shingles, brief=True).distinct())
    shingles = marked_rows(shingles, "set", pairs.select(F.explode(F.array("a", "b")).alias("set")))
    parts = min(PARTS, pairs.count() // max(1, PARTNERS * sets.count()) + 1)
    labels = None
    for part in range(parts):
        rest = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part)
        if labels is not None:
            own, other = labels.toDF("a", "own"), labels.toDF("b", "other")
            rest = stored(rest.join(own, "a", "left").join(other, "b", "left").where("own is null or other is null or own <> other").select("a", "b"))
        found = stored(similar(rest, shingles))
        links = found if links is None else links.union(found)
        labels = connected(links)
    return links, labels


def _searched(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets that share a block, differ in component and pass the bound of the R-tree.

    A block is dealt into parts of about TILE sets and any two parts meet in a task, so no task
    holds a whole large block. Small blocks share a task.
    """
    sizes = members.groupBy("block").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
    open_blocks = sizes.where("low <> high").withColumn("parts", F.ceil(F.col("size") / TILE))
    rows = members.join(open_blocks, "block").withColumn("part", F.pmod(F.xxhash64("set", "block"), F.col("parts")))
    tiles = F.transform(F.expr("sequence(0L, parts - 1)"), lambda k: F.struct(F.least("part", k).alias("low"), F.greatest("part", k).alias("high")))
    dealt = rows.join(sets.select("set", "counts"), "set").select("block", "set", "label", "part", "counts", "parts", F.explode(tiles).alias("tile"))
    shared = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(4096))).otherwise(F.xxhash64("block", "tile"))

    def search(table: pa.Table) -> pa.Table:
        block, ids, label, part = (table[name].to_numpy() for name in ("block", "set", "label", "part"))
        low = table["low"].to_numpy()
        points = vectors(table["counts"])
        order = np.argsort(block, kind="stable")
        pairs = [np.zeros((0, 2), np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            own = rows[part[rows] == low[rows]]
            other = rows[part[rows] != low[rows]] if (part[rows] != low[rows]).any() else own
            if len(own):
                found = tree_pairs(points[own], points[other])
                a, b = own[found[:, 0]], other[found[:, 1]]
                differ = label[a] != label[b]
                pairs.append(np.sort(np.stack((ids[a[differ]], ids[b[differ]]), axis=1), axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    columns = dealt.select("block", "set", "label", "part", "counts", F.col("tile.low").alias("low"), shared.alias("task"))
    return columns.groupBy("task").applyInArrow(search, "a long, b long").distinct()


def _components(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `summaries` of all rows, and (set, doc_id, first) for each set.

    `first` is the smallest (doc_id, set) among the sets that links lead to, of those with a doc_id.
    """
    with temporary_tables(documents.sparkSession) as keep:
        summary = keep(summaries(documents))
        members = shared_blocks(section_keys(documents))
        points = summary.where("set is not null").groupBy("set").agg(
            F.min("doc_id").alias("doc_id"), *(F.first(name).alias(name) for name in ("n_shingles", "counts"))
        )
        points = stored(points)

        order = Window.partitionBy("block").orderBy(F.xxhash64("set"), "set")
        placed = stored(members.withColumn("place", F.row_number().over(order)))
        centres = placed.where(F.col("place") <= STARS).select("block", F.col("set").alias("centre"), F.col("place").alias("centre_place"))
        stars = placed.join(centres, "block").where("place > centre_place").select(F.col("set").alias("a"), F.col("centre").alias("b"))
        # Many centres are unlike texts with a common passage. Of those that pass the bound, one for each set joins
        # most near copies; pairs within a component need no comparison any more.
        stars = stored(bounded(stars.distinct(), points))
        nearest = stars.groupBy("a").agg(F.min_by("b", F.struct(F.xxhash64("b"), "b")).alias("b"))
        links, labels = _joined(stored(nearest), documents, points)

        own, other = labels.toDF("a", "own"), labels.toDF("b", "other")
        apart = stars.join(own, "a", "left").join(other, "b", "left").where("own is null or other is null or own <> other")
        apart = apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        rest = placed.where(F.col("place") > STARS).join(labels.withColumnRenamed("node", "set"), "set", "left")
        searched = stored(_searched(rest.withColumn("label", F.coalesce("label", "set")), points).union(apart).distinct())
        if not searched.isEmpty():
            _, labels = _joined(searched, documents, points, links)

        own = points.select("set", "doc_id", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "set")).alias("own"))
        grouped = own.join(labels.withColumnRenamed("node", "set"), "set")
        smallest = grouped.groupBy("label").agg(F.min("own").alias("smallest"))
        linked = grouped.join(smallest, "label").select("set", "smallest")
        return summary, keep(own.join(linked, "set", "left").select("set", "doc_id", F.coalesce("smallest", "own").alias("first")))


def linked_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `documents` (doc_id, text).

    Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.8 or
    more; component_id is the smallest doc_id that links lead to. Words are runs without ASCII
    white space, with A-Z in lower case. A document of fewer words has its whole sequence as one
    shingle; one without words, or with a null text, has none and stands alone. Rows that repeat
    a doc_id are linked by their texts like any others. A row without a doc_id takes part but
    names no component. Other columns are ignored.

    Sets are compared by 64-bit hashes of their shingles.
    """
    summary, sets = _components(documents)
    names = sets.select("set", F.coalesce("first.doc_id", "doc_id").alias("component_id"))
    return summary.join(names, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _with_sets(documents: DataFrame) -> DataFrame:
    """Add `_set` to each row: the id of its text's set, 0 where there is no word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([set_id(found) if len(found) else 0 for found in shingle_sets(batch["text"])], pa.int64())
            yield pa.record_batch([*batch.columns, ids], [*batch.schema.names, "_set"])

    return map_texts(documents, run, StructType([*documents.schema.fields, StructField("_set", LongType())]))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of `documents` without near copies: of linked texts the one with the smallest doc_id stays.

    Unlike texts under one doc_id all stay; of equal ones, or such without words, one does. Rows
    without a doc_id all stay.
    """
    summary, sets = _components(documents)
    firsts = sets.where("doc_id is not null and first.set = set").select("doc_id", F.col("set").alias("_set"))
    wordless = summary.where("doc_id is not null and set is null").select("doc_id", F.lit(0).cast("long").alias("_set"))
    kept = stored(firsts.union(wordless.distinct()))
    rows = _with_sets(documents.where("doc_id is not null")).join(kept, ["doc_id", "_set"], "left_semi")
    return rows.dropDuplicates(["doc_id", "_set"]).drop("_set").union(documents.where("doc_id is null"))
