from pyspark.sql import Window
from pyspark.sql import functions as F

from caseflow.operators.numbering import append_ids, number_rows


def test_dense_numbering_matches_global_row_number(spark):
    # A hot leading key (a third of the rows), NULL keys and several partitions.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id") % 500).alias("g"),
        (F.col("id") * 7919 % 30011).alias("k"),
    ).unionByName(spark.createDataFrame([(None, 1), (5, None)], "g long, k long"))
    got = number_rows(df, ["g", "k"], name="rn", rows_per_partition=2000)
    want = got.withColumn("exp", F.row_number().over(Window.orderBy(F.asc_nulls_first("g"), F.asc_nulls_first("k"))))
    assert want.filter("rn != exp").count() == 0
    stats = got.agg(F.min("rn"), F.max("rn"), F.countDistinct("rn")).first()
    assert tuple(stats) == (1, 30002, 30002)


def test_numbering_is_stable_across_recomputation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 31 % 5003).alias("k"))
    numbered = number_rows(df, ["k"], name="rn", rows_per_partition=500)
    joined = numbered.alias("a").join(numbered.alias("b"), F.col("a.k") == F.col("b.k"))
    assert joined.filter(F.col("a.rn") != F.col("b.rn")).count() == 0


def test_append_ids_continue_after_base_max(spark):
    base = spark.createDataFrame([(3,), (9,)], "id long")
    new = spark.createDataFrame([(20, "b"), (10, "a"), (30, "c")], "t long, v string")
    rows = append_ids(new, base, "id", ["t"], "id").orderBy("id").collect()
    assert [(r.v, r.id) for r in rows] == [("a", 10), ("b", 11), ("c", 12)]


def test_append_ids_on_empty_base(spark):
    base = spark.createDataFrame([], "id long")
    new = spark.createDataFrame([(2,), (1,)], "t long")
    assert sorted(r.id for r in append_ids(new, base, "id", ["t"], "id").collect()) == [1, 2]
