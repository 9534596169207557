"""Trained operators: accuracy on documents they did not learn from, odd tables, and the best path by trying all."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import language, quality_classifier, queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_languages_of_held_out_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and text rlike '[a-zA-Z]'")
    found = queries.document_languages(spark, folder).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    n, right = found.agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))).first()
    assert n > 100 and right > 0.9 * n


def test_quality_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"  # the smaller tables hold too few bad documents to judge by
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    rows = np.array(queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality").collect())
    good, bad = rows[rows[:, 1] == 1, 0], rows[rows[:, 1] == 0, 0]
    assert len(good) > 20 and len(bad) > 20
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.8  # area under the ROC curve


def test_best_labels_match_all_paths():
    random = np.random.default_rng(5)
    for words in (1, 2, 5, 6):
        scores = random.normal(0, 12, (words, 3)).astype(np.float32)

        def worth(path, scores=scores):
            return sum(scores[i, label] for i, label in enumerate(path)) - language.SWITCH * sum(a != b for a, b in itertools.pairwise(path))

        best = max(itertools.product(range(3), repeat=words), key=worth)
        assert worth(language.best_labels(scores).tolist()) == pytest.approx(worth(best), abs=1e-3)


def test_empty_tables_and_repeated_rows(spark):
    rows = [(1, "the dog and the cat " * 9, "en"), (1, "the dog and the cat " * 9, "en"), (2, None, None), (None, "", "en")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(texts)
    assert language.label_spans(texts, model).count() == 4
    assert language.label_spans(texts.limit(0), model).count() == 0
    quality = quality_classifier.fit(texts, texts.where("doc_id = 1"))
    scores = [row.score for row in quality_classifier.scored(texts, quality).collect()]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
    assert quality_classifier.scored(texts.limit(0), quality).count() == 0
