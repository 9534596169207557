"""Language identification that follows a text as it switches languages.

Each word gets a score for each language from letter triples counted in labelled documents. The
script of its letters rules out languages not written in it. The best sequence of labels, where
every switch costs a penalty, divides a text into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import PIECE, SPACES, map_texts, spans, text_bytes

TRIPLES = 1 << 15  # hashed letter triples
SWITCH = 15.0  # log-likelihood that a change of language costs
WEIGHT = 0.5  # triples overlap, so each counts in part
SCRIPTS = (  # name, first and last code point of the letters
    ("Latin", 0x41, 0x24F), ("Greek", 0x370, 0x3FF), ("Cyrillic", 0x400, 0x52F), ("Armenian", 0x530, 0x58F),
    ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x77F), ("Devanagari", 0x900, 0x97F), ("Thai", 0xE00, 0xE7F),
    ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7A3),
)


def _script_table() -> np.ndarray:
    """Script number (from 1) by the first two UTF-8 bytes of a letter, 0 for anything else."""
    table = np.zeros((256, 256), np.int8)
    for number, (_, first, last) in enumerate(SCRIPTS, 1):
        for code in range(max(first, 0x80), last + 1, 32):
            table[tuple(chr(code).encode()[:2])] = number
    letters = [code for code in range(128) if chr(code).isalpha()]
    table[letters] = 1
    return table.reshape(-1)


SCRIPT_OF = _script_table()
FOLDED = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 0 for b in range(256)], np.uint32)


@dataclass
class Model:
    """Score of each triple and each script (rows) for each language (columns)."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triple at each byte (-1 where there is no letter), script there, and the words' bounds."""
    data, bounds = text_bytes(column)
    starts, ends = spans(~SPACES[data], bounds)
    letters = FOLDED[data]
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    inner = bounds[:-1][np.diff(bounds) > 0]
    before[inner] = 0
    after[bounds[1:][np.diff(bounds) > 0] - 1] = 0
    code = (before * np.uint32(0x9E3779B1) + letters * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    second = np.append(data[1:], 0).astype(np.int64) if len(data) else data.astype(np.int64)
    script = SCRIPT_OF[data.astype(np.int64) * 256 + second]
    return np.where(letters > 0, code.astype(np.int32), -1), script, starts, ends, np.searchsorted(starts, bounds)


def fit(documents: DataFrame) -> Model:
    """Count the triples and scripts of each language over all rows of `documents` (text, lang).

    Rows with a null text or lang teach nothing. What reaches the driver is a table of at most
    TRIPLES rows for each language.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(TRIPLES + len(SCRIPTS) + 1, np.int64))
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                code, script, *_ = words_of(batch["text"].filter(pa.array(langs == lang)))
                totals[lang][:TRIPLES] += np.bincount(code[code >= 0], minlength=TRIPLES)
                totals[lang][TRIPLES:] += np.bincount(script, minlength=len(SCRIPTS) + 1)
        for lang, counts in totals.items():
            feature = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(feature), pa.string()), feature, counts[feature]], ["lang", "feature", "n"])

    rows = documents.select("text", "lang").where("text is not null and lang is not null")
    counted = map_texts(rows, run, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((TRIPLES + len(SCRIPTS) + 1, len(languages)))
    counts[counted["feature"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    triples = counts[:TRIPLES] + 0.5
    share = counts[TRIPLES:] / np.maximum(1, counts[TRIPLES + 1 :].sum(axis=0))
    scripts = np.where(share >= 0.01, 0.0, -1000.0)
    scripts[scripts.max(axis=1, initial=-1000.0) < 0] = 0  # a script that no language uses rules out none
    scripts[0] = 0
    return Model(languages, (WEIGHT * np.log(triples / triples.sum(axis=0))).astype(np.float32), scripts.astype(np.float32))


def word_scores(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Score of each word (row) for each language, and the bounds of each text's words."""
    code, script, starts, ends, bounds = words_of(column)
    scores, first = np.zeros((len(starts), len(model.languages)), np.float32), 0
    table = np.vstack((model.triples, np.zeros((1, len(model.languages)), np.float32)))  # -1: no letter
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE, "right")))
        low, high = starts[first], ends[last - 1]
        at = starts[first:last] - low
        scores[first:last] = np.add.reduceat(table[code[low:high]], at, axis=0)
        scores[first:last] += model.scripts[np.maximum.reduceat(script[low:high], at)]
        first = last
    return scores, bounds


def best_labels(scores: np.ndarray) -> np.ndarray:
    """The sequence of languages with the highest score, less SWITCH for each change (Viterbi)."""
    came = np.zeros(scores.shape, np.int32)
    stay, total = np.arange(scores.shape[1]), np.zeros(scores.shape[1])
    for i, own in enumerate(scores):
        top = int(total.argmax())
        switch = total < total[top] - SWITCH
        came[i] = np.where(switch, top, stay)
        total = np.where(switch, total[top] - SWITCH, total) + own
    labels, label = np.zeros(len(scores), np.int64), int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = label
        label = came[i, label]
    return labels


def never_switches(scores: np.ndarray, bounds: np.ndarray, leader: np.ndarray) -> np.ndarray:
    """Texts for which no run of words gains half a switch or more over their best language.

    For these the best sequence is that language throughout: m spans without it cost m - 1 switches,
    which is at least half a switch for each span.
    """
    texts = np.repeat(np.arange(len(leader)), np.diff(bounds))
    filled = np.flatnonzero(np.diff(bounds))
    gain = np.zeros(len(leader))
    own = scores[np.arange(len(scores)), leader[texts]].astype(np.float64)
    for language in range(scores.shape[1]):
        sums = np.cumsum(scores[:, language] - own)
        before = sums - (scores[:, language] - own)
        # An offset for each text keeps the running minimum inside it.
        offset = texts * (np.abs(sums).max(initial=0) * 2 + 1)
        lowest = np.minimum.accumulate(before - offset) + offset
        gain[filled] = np.maximum(gain[filled], np.maximum.reduceat(sums - lowest, bounds[filled]))
    return gain < SWITCH / 2


def label_spans(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang, score, spans) for each row of `documents` (doc_id, text).

    spans lists (lang, first_word, n_words) in order; lang is the language of most words, the
    first in the alphabet if several tie. score is the share of the text's words in that language,
    times the probability of it against the next best over these words. A null text, or one
    without a letter, is `und` with score 0 and no spans. Repeated rows are kept.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, bounds = word_scores(batch["text"], model)
            filled = np.flatnonzero(np.diff(bounds))
            totals = np.zeros((len(bounds) - 1, len(model.languages)))
            if len(filled):
                totals[filled] = np.add.reduceat(scores, bounds[filled], axis=0, dtype=np.float64)
            leader = totals.argmax(axis=1)
            steady = never_switches(scores, bounds, leader)
            rows = []
            for i, lettered in enumerate(batch["lettered"].to_pylist()):
                first, last = bounds[i], bounds[i + 1]
                if not lettered or first == last:
                    rows.append(("und", 0.0, []))
                    continue
                labels = np.full(last - first, leader[i]) if steady[i] else best_labels(scores[first:last])
                starts = np.concatenate(([0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]))
                shares = np.bincount(labels, minlength=len(model.languages)) / len(labels)
                best = int(shares.argmax())
                total = totals[i] if steady[i] else scores[first:last][labels == best].sum(axis=0)
                rest = np.delete(total, best).max(initial=-np.inf)
                score = float(shares[best] / (1 + np.exp(np.clip(rest - total[best], -50, 50))))
                parts = [{"lang": model.languages[labels[a]], "first_word": int(a), "n_words": int(b - a)} for a, b in zip(starts, starts[1:], strict=False)]
                rows.append((model.languages[best], score, parts))
            span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), span))]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "lang", "score", "spans"])

    if not model.languages:
        nothing = "cast(null as array<struct<lang: string, first_word: bigint, n_words: bigint>>)"
        return documents.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.expr(nothing).alias("spans"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    schema = "doc_id long, lang string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text", lettered), run, schema)
