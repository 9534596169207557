"""Aligned tokenizers against sets of cut places, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from caseflow.llm import alignment

ODD = [*"ab1.,'s  \t\n\r\xa0é漢字🙂\x1c\x85<>|▁", "<|endoftext|>", "</s>", " the", "  ", "ing", "'ll", "don't"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain(aligner: alignment.Aligner, text: str | None) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    """Both encodings of the whole text, cut wherever a token of either ends."""
    if not text:
        return 0, 0, []
    sides = (aligner.left.encode(" " + text, add_special_tokens=False).ids, aligner.left_bytes), (aligner.right.encode(text), aligner.right_bytes)
    if any(b"".join(known[i] for i in ids) != (" " + text).encode() for ids, known in sides):
        return 0, 0, []
    ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for ids, known in sides]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    groups = [tuple([i for i, end in zip(ids, own, strict=True) if low < end <= high] for (ids, _), own in zip(sides, ends, strict=True)) for low, high in zip(cuts, cuts[1:], strict=False)]
    return len(sides[0][0]), len(sides[1][0]), groups


def test_groups_match_cut_places(spark, folder, monkeypatch):
    dice = random.Random(5)
    texts = [None, "", " ", "   ", "word", "a▁b", "x" * 20_000, "no break here " * 3000]
    texts += ["".join(dice.choices(ODD, k=dice.randrange(1, 15))) for _ in range(400)] * 2
    monkeypatch.setattr(alignment, "SLICE", 50)
    aligner = alignment.Aligner(folder)
    expected = [plain(aligner, text) for text in texts]
    written = [(a, b, ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)) for a, b, groups in expected]
    assert [row[:3] for row in aligner.aligned(texts)] == written

    documents = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    found = alignment.aligned(documents, folder).cache()
    assert {row.doc_id: (row.n_a, row.n_b, row.groups) for row in found.collect()} == dict(enumerate(written))

    links = [[(left[-1], right[-1]) for left, right in groups] for *_, groups in expected]
    counts = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, right), n in counts.items():
        most[right] = max(most[right], n)
    sums = {i: (len(own), sum(counts[pair] == most[pair[1]] for pair in own), sum(counts[pair] for pair in own)) for i, own in enumerate(links)}
    counted = alignment.with_link_counts(found, folder)
    assert {row.doc_id: (row.n_links, row.n_best, row.count_sum) for row in counted.collect()} == sums
    assert alignment.with_link_counts(found.where("doc_id < 0"), folder).isEmpty()
    found.unpersist()
