"""Repeated passages against a plain count of all runs of 35 words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import repeats, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts: list[str | None]) -> list[tuple[str, int, int]]:
    split = [WORD.findall(text or "") for text in texts]
    seen = Counter(tuple(own[i : i + 35]) for own in split for i in range(len(own) - 34))
    out = []
    for own in split:
        covered = {k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        out.append((" ".join(word for k, word in enumerate(own) if k not in covered), len(own), len(covered)))
    return out


@pytest.mark.parametrize("part", [300, 2 << 20])
def test_repeats_match_a_plain_count(spark, monkeypatch, part):
    dice = random.Random(part)
    fresh = lambda n: [f"w{dice.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (34, 35, 36, 60, 200, 700)]
    texts = [None, "", " \n", "one", " ".join(fresh(34)), " ".join(passages[3]), " ".join(passages[3]), "again " * 500, "x" * 50_000]
    for _ in range(150):
        parts = [dice.choice([fresh(dice.randrange(60)), dice.choice(passages), dice.choice(passages)[dice.randrange(20) :]]) for _ in range(4)]
        own = [word for chosen in parts for word in chosen]
        if dice.random() < 0.5 and own:
            own[dice.randrange(len(own))] = dice.choice(["Edited", "ß", "a b"])
        texts.append(dice.choice([" ", "\n", " \t"]).join(own))
    texts += [texts[-1].upper(), texts[-1].swapcase()]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(5, " ".join(passages[4]), 2), (None, texts[-5], 3), (7, texts[7], 1)]
    monkeypatch.setitem(repeats.in_parts.__globals__, "PART", part)
    monkeypatch.setattr(words.in_parts, "__defaults__", (part,))
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(5)
    expected = sorted((str(doc_id), *row) for (doc_id, *_), row in zip(rows, plain([text for _, text, _ in rows]), strict=True))
    assert sorted((str(row.doc_id), row.text, row.n_words, row.n_removed) for row in repeats.without_repeats(documents).collect()) == expected
    assert repeats.without_repeats(documents.where("spans > 9")).isEmpty()


def test_anchor_is_the_lowest_of_its_edge():
    values = np.array([5, 3, 3, 9, 1, 7, 7, 7])
    assert repeats.lowest(values, 3).tolist() == [1, 1, 4, 4, 4, 5]
    assert repeats.paths_of(pa.array(["a b c", None])) is None
