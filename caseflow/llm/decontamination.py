"""Find benchmark items in documents, also with their numbers, names and units changed.

Texts become templates: numbers, names and units give way to placeholders of their type. Windows
of a template that also occur in an item's template are hits, and so are equal windows of the plain
tokens, whatever their case. An item counts as found if hits cover enough of it and its values were
replaced consistently: one value of the item always stands for one value of the document, and the
reverse. Words that many items have in common, such as an opening, tell little: hits must also cover
half of the item when each token counts by how few items share its window. Items shorter than a
window are found where all their tokens follow one another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import map_texts, mix, span_hashes, spans, text_bytes, window_hashes
from caseflow.sources.storage import stored

WIDTH = 8  # tokens in a window
LITERALS = 4  # of them that must be no placeholders
SHIFT = 8  # tokens by which successive hits of a copy may be moved against each other
COVERAGE = 0.5  # share of an item's tokens that hits must cover
BLOCK_BYTES = 8 << 20  # benchmark text that is indexed and sent to workers at a time
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hrs ms w kw v a hz khz mhz ghz kb mb gb tb "
    "meter meters metre metres kilometers kilometres miles feet inches grams kilograms pounds litres liters seconds minutes hours "
    "days weeks months years dollars euros cents percent degrees"
).split()
NUMBER, NAME, UNIT = 1, 2, 3


def _codes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


DIGIT, UPPER, INNER, STOPS = _codes("0123456789"), _codes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _codes(".,"), _codes(".!?:\n")


def _small_letters() -> np.ndarray:
    """The small letter of each letter of two UTF-8 bytes, both as 16-bit numbers."""
    table = np.arange(1 << 16, dtype=np.uint16)
    for code in range(0x80, 0x800):
        small = chr(code).lower().encode()
        if len(small) == 2:
            table[int.from_bytes(chr(code).encode())] = int.from_bytes(small)
    return table


SMALL_LETTERS = _small_letters()
LETTER = np.array([chr(b).isalnum() or b >= 128 for b in range(128)] + [True] * 128)


def unit_hashes() -> np.ndarray:
    data, bounds = text_bytes(pa.array(UNITS))
    return np.sort(span_hashes(data, bounds[:-1], bounds[1:]))


@dataclass
class Template:
    """Tokens of a column of texts: values, slot types (0: literal) and each text's bounds."""

    values: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    def plain(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the `width` plain tokens from each token on, and whether one text holds them all."""
        hashes = window_hashes(self.values, width)
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(hashes)]
        return hashes, np.arange(len(hashes)) + width <= ends

    def typed(self) -> np.ndarray:
        """Hash of each window with placeholders for the slots."""
        return window_hashes(np.where(self.slots > 0, mix(self.slots.astype(np.uint64)), self.values), WIDTH)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of all windows: of the template where it has enough literals, and plain ones.

        A window without placeholders is the same in both forms and is listed once.
        """
        plain, whole = self.plain(WIDTH)
        if not len(plain):
            return plain, np.zeros(0, np.int64)
        literals = np.concatenate(([0], np.cumsum(self.slots == 0)))
        literals = literals[WIDTH:] - literals[:-WIDTH]
        typed, literal = np.flatnonzero(whole & (literals >= LITERALS)), np.flatnonzero(whole & (literals < WIDTH))
        return np.concatenate((self.typed()[typed], plain[literal])), np.concatenate((typed, literal))


def template(column: pa.Array) -> Template:
    """Cut texts into tokens and mark those that are numbers, names or units.

    A token is a run of letters and digits; a point or comma between digits belongs to it. Names
    are capitalised words inside a sentence, units are unit words right after a number.
    """
    data, bounds = text_bytes(column)
    solid = LETTER[data]
    if len(data) > 2:
        solid[1:-1] |= INNER[data[1:-1]] & DIGIT[data[:-2]] & DIGIT[data[2:]]
    starts, ends = spans(solid, bounds)
    folded = data.copy()  # capitals of any alphabet count as small letters, as A-Z do
    leads = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF))
    small = SMALL_LETTERS[data[leads].astype(np.int64) * 256 + data[leads + 1]]
    folded[leads], folded[leads + 1] = small >> 8, small & 255
    values, texts = span_hashes(folded, starts, ends), np.searchsorted(starts, bounds)
    number = DIGIT[data[starts]]
    second = data[np.minimum(starts + 1, len(data) - 1)] if len(data) else data[starts]
    accented = (data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    capital = accented | (UPPER[data[starts]] & ~UPPER[second] & (ends - starts > 1))
    stops = np.concatenate(([0], np.cumsum(STOPS[data])))
    opening = np.ones(len(starts), bool)
    opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opening[texts[:-1][np.diff(texts) > 0]] = True
    after_number = np.concatenate(([False], number[:-1])) if len(number) else number
    unit = np.isin(values, unit_hashes()) & after_number
    slots = np.select([number, unit, capital & ~opening], [NUMBER, UNIT, NAME], 0)
    return Template(values, slots, texts)


@dataclass
class Items:
    """Benchmark items with their telling windows in the order of the hashes.

    The others, whose tokens can't make up half of an item's weight, are listed by item in `common`
    (hashes, places, bounds). `short` has the items of fewer tokens than a window, by length: sorted
    hashes and item numbers.
    """

    ids: list[int]
    template: Template
    weights: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    common: tuple[np.ndarray, np.ndarray, np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _weights(found: Template) -> np.ndarray:
    """Weight of each token: one by the number of items that have its window, of all its windows the most common."""
    weights = np.ones(len(found.values))
    starts = np.flatnonzero(found.plain(WIDTH)[1])
    if len(starts):
        items = np.searchsorted(found.bounds, starts, "right") - 1
        _, which = np.unique(found.typed()[starts], return_inverse=True)
        holders = np.bincount(np.unique(which * len(found.bounds) + items) // len(found.bounds))
        for k in range(WIDTH):
            weights[starts + k] = np.minimum(weights[starts + k], 1 / holders[which])
    return weights


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _common(weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens that, with all of the same item that weigh no more, stay below the coverage asked for."""
    items = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((weights, items))
    last = np.append((np.diff(weights[order]) != 0) | (np.diff(items[order]) != 0), True)[: len(order)]
    ends = np.flatnonzero(last)[np.cumsum(last) - last]  # of each token's run of equal weights
    total = np.concatenate(([0], np.cumsum(weights[order])))
    common = np.zeros(len(weights), bool)
    common[order] = total[ends + 1] - total[bounds[:-1]][items] < COVERAGE * _sums(weights, bounds)[items] - 1e-9
    return common


def index_items(ids: list[int], texts: pa.Array) -> Items:
    found = template(texts)
    weights = _weights(found)
    hashes, places = found.windows()
    shared = np.concatenate(([0], np.cumsum(_common(weights, found.bounds))))
    light = shared[places + WIDTH] - shared[places] == WIDTH
    order = np.argsort(hashes[~light], kind="stable")
    by_place = np.flatnonzero(light)[np.argsort(places[light], kind="stable")]
    common = hashes[by_place], places[by_place], np.searchsorted(places[by_place], found.bounds)
    short, lengths = {}, np.diff(found.bounds)
    for length in range(1, WIDTH):
        numbers = np.flatnonzero(lengths == length)
        if len(numbers):
            whole = found.plain(length)[0][found.bounds[numbers]]
            by_hash = np.argsort(whole, kind="stable")
            short[length] = whole[by_hash], numbers[by_hash]
    return Items(ids, found, weights, hashes[~light][order], places[~light][order], common, short)


def _matches(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of equal values in `hashes` and in the sorted `known`."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.searchsorted(known, hashes, "left")
    hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashes)
    low = low[hit]
    many = np.searchsorted(known, hashes[hit], "right") - low
    return np.repeat(hit, many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())


def _copies(at: np.ndarray, among: np.ndarray, rows: np.ndarray, numbers: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of hits that may be one copy of an item and are enough to cover it.

    Hits of a copy lie at nearly equal offsets from their places in the item, also where the item
    repeats a phrase. With longer insertions a copy still shows as a run of growing item places.
    """
    by_offset, by_text = np.lexsort((at, at - among, numbers, rows)), np.lexsort((among, at, numbers, rows))
    jumps, falls = np.diff((at - among)[by_offset]) > SHIFT, np.diff(among[by_text]) <= 0
    for order, apart in ((by_offset, jumps), (by_text, falls)):
        new = apart | (np.diff(rows[order]) != 0) | (np.diff(numbers[order]) != 0)
        bounds = np.concatenate(([0], np.flatnonzero(new) + 1, [len(order)]))
        enough = np.diff(bounds) * WIDTH >= COVERAGE * lengths[numbers[order[bounds[:-1]]]]
        for k in np.flatnonzero(enough):
            yield order[bounds[k] : bounds[k + 1]]


def _consistent(own: np.ndarray, other: np.ndarray) -> bool:
    """Whether values map one to one."""
    pairs = set(zip(own.tolist(), other.tolist(), strict=True))
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def _hits(texts: Template, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places in the texts and in the items of equal windows, where a text and an item share a telling one."""
    hashes, places = texts.windows()
    hit, item = _matches(hashes, items.hashes)
    first = np.stack((places[hit], items.places[item]))
    rows, numbers = np.unique(np.stack([np.searchsorted(part.bounds, own, "right") - 1 for part, own in zip((texts, items.template), first, strict=True)]), axis=1)
    shared, among, bounds = items.common
    sizes = bounds[numbers + 1] - bounds[numbers]
    asked = np.repeat(bounds[numbers] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    if not len(asked):
        return first, first[:, :0]

    def within(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))

    own = np.searchsorted(texts.bounds, places, "right") - 1
    near = np.flatnonzero(np.isin(own, rows))
    known = within(own[near], hashes[near])
    order = np.argsort(known)
    hit, found = _matches(within(np.repeat(rows, sizes), shared[asked]), known[order])
    return first, np.stack((places[near[order[found]]], among[asked[hit]]))


def leaks(column: pa.Array, items: Items) -> Iterator[tuple[int, int, float, int]]:
    """(row, item number, share covered, values changed) for each item found in each text."""
    texts, lengths = template(column), np.diff(items.template.bounds)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for length, (known, short) in items.short.items():
        hashes, whole = texts.plain(length)
        places = np.flatnonzero(whole)
        hit, item = _matches(hashes[places], known)
        rows = np.searchsorted(texts.bounds, places[hit], "right") - 1
        best.update(dict.fromkeys(zip(rows.tolist(), short[item].tolist(), strict=True), (1.0, 0)))
    at, among = np.unique(np.concatenate(_hits(texts, items), axis=1), axis=1)
    totals = _sums(items.weights, items.template.bounds)
    rows = np.searchsorted(texts.bounds, at, "right") - 1
    numbers = np.searchsorted(items.template.bounds, among, "right") - 1
    for copy in _copies(at, among, rows, numbers, lengths) if len(at) else ():
        # Each token of the item goes with one of the text, by the offset that most hits have.
        offsets = at[copy] - among[copy]
        found, counts = np.unique(offsets, return_counts=True)
        near = copy[np.argsort(np.abs(offsets - found[counts.argmax()]), kind="stable")]
        token, first = np.unique((among[near][:, None] + np.arange(WIDTH)).ravel(), return_index=True)
        match = (at[near][:, None] + np.arange(WIDTH)).ravel()[first]
        number = int(numbers[copy[0]])
        share = len(token) / lengths[number]
        slot = items.template.slots[token] > 0
        own, other = items.template.values[token[slot]], texts.values[match[slot]]
        weight = items.weights[token].sum() / totals[number]
        if min(share, weight + 1e-9) >= COVERAGE and _consistent(own, other):
            key = (int(rows[copy[0]]), number)
            best[key] = max(best.get(key, (0.0, 0)), (float(share), len(np.unique(own[own != other]))))
    for (row, number), (share, changed) in best.items():
        yield row, number, share, changed


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark (item_id, text) in blocks of bounded size, each indexed on the driver."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        yield index_items(rows["item_id"].tolist(), pa.array(rows["text"], pa.string()))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, changed_values) for each benchmark item found in a document.

    Every row of `documents` (doc_id, text) meets every item, one block of items after the other.
    Null texts and items, and items without a token, are never found. Repeated rows are reported
    each. Other columns are ignored. changed_values counts the item's values that the document
    replaces.
    """
    texts, schema = documents.select(F.col("doc_id").cast("long"), "text"), "doc_id long, item_id long, coverage double, changed_values long"

    def found(items: Items) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(batch["doc_id"][row].as_py(), items.ids[number], share, changed) for row, number, share, changed in leaks(batch["text"], items)]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.record_batch(columns, ["doc_id", "item_id", "coverage", "changed_values"])

        return map_texts(texts, run, schema)

    # Stored, so that only one block's index is in memory at a time.
    return reduce(DataFrame.union, (stored(found(items)) for items in item_blocks(benchmark)))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `documents` in which `find_leaks` finds no item, with all their columns."""

    def clean(documents: DataFrame, items: Items) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[[row for row, *_ in leaks(batch["text"], items)]] = False
                yield batch.filter(pa.array(kept))

        return map_texts(documents, run, documents.schema)

    for number, items in enumerate(item_blocks(benchmark)):
        documents = clean(stored(documents) if number else documents, items)
    return documents
