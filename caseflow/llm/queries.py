"""Corpus jobs over the tables of a snapshot folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import alignment, byte_pair, decontamination, language, line_dedup, manifest, quality_classifier, quality_rules, repeats, sharding, shingle_join, surrogates
from caseflow.sources.storage import stored

VOCABULARY = "byte_bpe_50k.tiktoken"


def _vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Deals documents into parts by their id, for held-out rows."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, also with other numbers, names and units."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, a digest of its ids and one of the text decoded from them."""
    path = os.path.join(_vocabularies(), VOCABULARY)
    return byte_pair.decode_documents(byte_pair.encode_documents(_table(spark, folder, "documents"), path), path)


def size_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 contiguous shards of nearly equal byte size."""
    shards = sharding.balanced_shards(_table(spark, folder, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text and whether the quality rules keep it."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
    judged = quality_rules.judged(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *(f"quality.{name}" for name in counts))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with personal data replaced, keyed by the session's ``caseflow.surrogate.key``, or by a random key that is forgotten."""
    key = spark.conf.get("caseflow.surrogate.key", None) or secrets.token_hex(32)
    return surrogates.pseudonymised(_table(spark, folder, "documents").select("doc_id", "text"), key)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each text, learned from positive labels outside the held-out quarter."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learned = _remainder(4) != 2
    model = quality_classifier.fit(documents.where(learned), labels.where(learned & (F.col("quality") == 1)))
    score = F.col("score")
    return quality_classifier.scored(documents, model).select(
        "doc_id", (~learned).alias("held_out"), score, (score >= 0.7).cast("int").alias("predicted")
    )


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of each document and a digest of its text without shared lines."""
    rest = line_dedup.without_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each text, learned from labelled documents outside the held-out third."""
    documents = _table(spark, folder, "documents")
    model = language.fit(documents.where(_remainder(3) != 1))
    labelled = language.label_spans(documents, model)
    return labelled.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 per cent or more."""
    return shingle_join.linked_documents(_table(spark, folder, "documents"))


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of each document, checked against a fifth of the rows with their text changed."""
    documents = _table(spark, folder, "documents")
    text, others = F.col("text"), [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    leaves = documents.select(
        "doc_id", "source", manifest.leaf_hash(*others, text).alias("leaf"), F.when(_remainder(5) == 0, manifest.leaf_hash(*others, changed)).alias("claimed")
    )
    proven = manifest.proofs(leaves)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    found = proven.withColumn("folded_root", manifest.folded(F.coalesce("claimed", "leaf"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of tokens by which two tokenizers divide each text, and how usual their links are."""
    found = alignment.aligned(_table(spark, folder, "documents"), _vocabularies())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    n_groups = F.expr("octet_length(links) div 4").cast("long").alias("n_groups")
    counted = alignment.with_link_counts(stored(found.select("doc_id", "n_a", "n_b", n_groups, digest, "links")), _vocabularies())
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each document and a digest of its text without passages that occur twice."""
    rest = repeats.without_repeats(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
