"""Cut a corpus into contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.storage import stored

ROW_OVERHEAD = 8  # bytes that a record takes besides its text


def balanced_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Assign each row of `documents` (doc_id, text) to one of `shards` contiguous runs of doc_id.

    Rows are range-partitioned by doc_id. The partitions' byte totals give each partition its
    offset in the corpus, so no task sees more than its own range. A row belongs to the shard in
    whose equal share of all bytes it starts; shards thus differ by a row's size at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and slot (position in
    the shard, from 0). Null texts count as empty, null doc_ids come first, and repeated rows are
    kept. Other columns are ignored. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),  # tells repeated rows apart
    )
    # Stored, so that totals and rows see the same partitions.
    parts = stored(sizes.repartitionByRange("doc_id", "row").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    # One row for each partition: these two windows see a few thousand rows at most.
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "row")
    start = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")
    placed = (
        parts.join(F.broadcast(offsets), "part")
        .withColumn("start", start)
        .withColumn("position", F.col("rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.expr(f"int({shards} * start div all_bytes)"))
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
