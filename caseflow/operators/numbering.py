"""Dense, gap-free numbering of rows in a total order, without funnelling rows into one task.

``row_number()`` over a window with no partition key moves every row to a single task. Here the
rows are range-partitioned by the full key, so that a hot value of a leading key column is spread
over many partitions. Rows are numbered inside their partition, and each partition's start offset
comes from the partitions' row counts (one row each, broadcast back).

Both the input and the partitioned rows are written to the shared folder. The input's plan thus
runs once, and everything that reads the numbered rows sees the same partitions; a plan that Spark
works out twice may place the range bounds differently each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.storage import stored

_PART, _LOCAL, _OFFSET, _SIZE = "__part", "__local", "__offset", "__size"

# Rows that one task sorts, about; the number of partitions follows from it and the row count.
ROWS_PER_PARTITION = 500_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_number",
    start: int | Column = 1,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by`` ascending, NULLs first.

    ``order_by`` names columns forming a unique key. ``start`` may be a literal or a scalar
    column such as ``max(id) + 1`` from a scalar subquery.
    """
    keys = [F.asc_nulls_first(k) for k in order_by]
    rows = stored(df)
    partitions = rows.count() // rows_per_partition + 1
    parts = stored(rows.repartitionByRange(partitions, *keys).withColumn(_PART, F.spark_partition_id()))
    # One row per partition: a window over all of them is bounded by the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = parts.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    offsets = sizes.select(_PART, (F.sum(_SIZE).over(before) - F.col(_SIZE)).alias(_OFFSET))
    begin = start if isinstance(start, Column) else F.lit(start)
    return (
        parts.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*keys)))
        .join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) - 1 + begin).cast("long"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def next_id(table: DataFrame, id_col: str) -> DataFrame:
    """One-row DataFrame ``__next_id`` = max(id) + 1 (1 for an empty table)."""
    return table.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("long").alias("__next_id"))


def append_ids(
    new_rows: DataFrame,
    base: DataFrame,
    base_id: str,
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Give new rows dense ids continuing after ``max(base.base_id)``, following ``order_by``.

    The max is one global aggregate (partial per task, one final row) used as a scalar subquery.
    """
    return number_rows(new_rows, order_by, name=name, start=next_id(base, base_id).scalar())
