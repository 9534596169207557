"""Remove lines that many documents share, leaving each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.storage import stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 64  # rows at most into which the documents of one line are summed up
WORD_BITS = 63  # lines in one word of a bitmap


def line_key(line: Column) -> Column:
    """What makes two lines equal: no blanks at either end, A-Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    only_ascii = F.octet_length(key) == F.length(key)
    return F.when(only_ascii, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def dropped_lines(documents: DataFrame, least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """Bitmaps of the lines to drop: (doc_id, text_hash, dropped array<struct<word, bits>>).

    A line of `least_length` code points or more, found in `least_documents` documents or more,
    stays in the largest doc_id that holds it. Bit i % 63 of word i div 63 stands for line i.
    Words without a dropped line, and documents without one, are left out. Lines whose doc_id is
    null count as those of one document, the smallest.
    """
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    keyed = lines.withColumn("key", line_key(F.col("content"))).where(F.length("key") >= least_length)
    # Stored: these short rows are read twice, and to split and hash all texts again would cost far more.
    hashed = stored(keyed.select("doc_id", "text_hash", "line", F.xxhash64("key").alias("hash"), F.hash("key").alias("check")))

    # A line may be in most documents, so they are counted in parts before its rows come together.
    by_document = hashed.groupBy("hash", "check", "doc_id").agg(F.lit(1).alias("one"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    parts = by_document.groupBy("hash", "check", part.alias("part")).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    # In the order of hashes, and of documents from the last, the first row names the one that keeps the line.
    same_line = Window.partitionBy("hash", "check").orderBy(F.desc_nulls_last("last"))
    in_order = parts.repartitionByRange("hash", "check").select(
        "hash", "check",
        F.col("last").alias("keeper"),
        F.row_number().over(same_line).alias("place"),
        F.sum("documents").over(same_line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("documents"),
    )
    shared = in_order.where((F.col("place") == 1) & (F.col("documents") >= least_documents)).select("hash", "check", "keeper")

    # Stored: a join of two plain exchanges lets Spark split the rows of a very common line.
    found = hashed.join(stored(shared), ["hash", "check"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    bit = F.expr(f"shiftleft(1L, line % {WORD_BITS})")
    words = found.groupBy("doc_id", "text_hash", F.expr(f"line div {WORD_BITS}").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def without_shared_lines(documents: DataFrame, least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """`documents` with the shared lines cut out of their texts, plus n_lines and n_dropped.

    See `dropped_lines` for what is cut. A null text is one empty line and becomes an empty text.
    Every row stays, also if no line is left; other columns are unchanged, but for columns named
    n_lines and n_dropped, which are replaced.
    """
    texts = documents.withColumn("text", F.coalesce("text", F.lit("")))
    bitmaps = dropped_lines(texts, least_length, least_documents).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        F.map_from_entries("dropped").alias("_dropped"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = texts.join(bitmaps, same, "left").withColumn("_lines", F.split("text", "\n"))

    def kept(_: Column, line: Column) -> Column:
        bits = F.coalesce(F.element_at("_dropped", F.floor(line / WORD_BITS)), F.lit(0).cast("long"))
        return F.getbit(bits, F.pmod(line, F.lit(WORD_BITS))) == 0

    rest = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(F.filter("_lines", kept))
    return (
        joined.withColumn("_rest", rest)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", (F.size("_lines") - F.size("_rest")).cast("long"))
        .withColumn("text", F.array_join("_rest", "\n"))
        .drop("_id", "_hash", "_dropped", "_lines", "_rest")
    )
