"""Exact percentiles by rank, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.numbering import number_rows


def percentiles(df: DataFrame, groups: Sequence[str], value: str, key: str, shares: Mapping[str, int]) -> DataFrame:
    """(groups, one column for each of `shares`): the smallest value that so many per cent of the group's rows don't exceed.

    `key` is a unique column that orders equal values. Rows with a NULL value must be left out
    before. Nothing is interpolated.
    """
    numbered = number_rows(df.select(*groups, value, key), [*groups, value, key], name="__row")
    sizes = numbered.groupBy(*groups).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    wanted = F.array(*(F.struct(F.lit(name).alias("name"), F.expr(f"__first + ({share} * __n + 99) div 100 - 1").alias("row")) for name, share in shares.items()))
    picked = sizes.select(F.explode(wanted).alias("wanted")).select("wanted.name", F.col("wanted.row").alias("__row"))
    chosen = numbered.join(picked, "__row")
    return chosen.groupBy(*groups).agg(*(F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in shares))
