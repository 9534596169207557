"""All five stages on small documents made up for this test."""

from __future__ import annotations

import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from caseflow.llm.byte_pair import SPLIT_PATTERN, read_ranks

LINE = "This line about the terms of use stands in a good many of the documents"


def test_documents_go_through_all_stages(spark, tmp_path, monkeypatch):
    import os

    import corpus_pipeline

    dice = random.Random(2)
    prose = lambda n: " ".join(dice.choice(["the", *(f"{kind}{dice.randrange(999)}" for kind in ("word", "thing", "name", "place"))]) for _ in range(n))
    own, item = [prose(80) for _ in range(12)], "how many of the apples does the farmer still have after the long day at the market in town"
    texts = [f"{LINE}\n{text}" for text in own[:6]] + own[6:]
    texts += [own[7] + " end", own[8], f"{prose(60)} {item} {prose(30)}", "short", None, "", "# " * 300]
    rows = [(i, text, "en", None if i % 2 else "web", len(text or "")) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents = documents.withColumns({name: F.lit("clash") for name in ("quality", "_words", "row", "kept")})
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = set(range(12))
    assert set(found) == kept
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.VOCABULARY))
    library = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i in kept:
        text = texts[i] if i == 5 or i > 5 else own[i]  # the shared line stays in the last document
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text)
