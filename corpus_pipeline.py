"""Turn raw documents into token ids for training, in five stages.

`run(spark, folder)` applies the stages to the folder's documents. Each stage's rows are written
as Parquet to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.byte_pair import encode_documents
from caseflow.llm.decontamination import without_leaks
from caseflow.llm.line_dedup import without_shared_lines
from caseflow.llm.quality_rules import passing
from caseflow.llm.queries import VOCABULARY
from caseflow.llm.shingle_join import one_of_each
from caseflow.sources.storage import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return passing(docs)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each widely shared line in one document only."""
    return without_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers, and their number."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", cut_shared_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir` and return the encoded documents."""
    folder, docs = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}", spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
