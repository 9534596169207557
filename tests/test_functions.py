from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from caseflow.functions import body as J
from caseflow.functions.numeric import percentage, rounded_decimal, rounded_mean
from caseflow.functions.text import ends_with_any, is_hashed_credential, leading_int, trimmed


def _half_up(a: int, b: int, scale: int) -> float:
    return float((Decimal(scale * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_exact_rounding_half_away_from_zero(spark):
    cases = [(1, 8), (1, 3), (2, 3), (1005, 100000), (0, 5), (7, 7), (123456789, 987654321), (1, 0)]
    df = spark.createDataFrame(cases, "a long, b long")
    rows = df.select("a", "b", percentage(F.col("a"), F.col("b")).alias("p"), rounded_mean(F.col("a"), F.col("b")).alias("m")).collect()
    for r in rows:
        if r.b == 0:
            assert r.p is None and r.m is None
        else:
            assert r.p == _half_up(r.a, r.b, 100)
            assert r.m == _half_up(r.a, r.b, 1)


def test_rounded_decimal(spark):
    got = spark.createDataFrame([(1, 8)], "a long, b long").select(rounded_decimal(F.col("a"), F.col("b")).alias("d")).first().d
    assert got == Decimal("12.50")


def test_body_field_kinds(spark):
    # Made-up request body covering the value shapes the request log carries.
    body = '{"a":12,"b":"12","c":"12abc","d":null,"e":true,"f":"","g":0,"h":["x","y"],"i":"TRUE","j":"false"}'
    df = spark.createDataFrame([(body,)], "body string").select(F.try_parse_json("body").alias("doc"))
    doc = F.col("doc")
    r = df.select(
        *[J.integer(doc, k).alias(f"int_{k}") for k in "abcdz"],
        *[J.is_given(doc, k).alias(f"given_{k}") for k in "abcdefghz"],
        *[J.is_absent(doc, k).alias(f"absent_{k}") for k in "dz"],
        J.boolean(doc, "e").alias("bool_e"), J.boolean(doc, "i").alias("bool_i"), J.boolean(doc, "j").alias("bool_j"),
        J.boolean(doc, "a").alias("bool_a"), J.array_length(doc, "h").alias("len_h"), J.array_length(doc, "z").alias("len_z"),
        J.text(doc, "a").alias("text_a"), J.text(doc, "b").alias("text_b"),
    ).first()
    assert (r.int_a, r.int_b, r.int_c, r.int_d, r.int_z) == (12, 12, None, None, None)
    assert (r.given_a, r.given_b, r.given_c, r.given_d, r.given_e, r.given_f, r.given_g, r.given_h, r.given_z) == (
        True, True, True, False, True, False, False, True, False,
    )
    assert r.absent_d and r.absent_z
    assert (r.bool_e, r.bool_i, r.bool_j, r.bool_a) == (True, True, False, None)
    assert (r.len_h, r.len_z) == (2, 0)
    assert (r.text_a, r.text_b) == (None, "12")


def test_text_helpers(spark):
    # Made-up e-mails and credential strings for the test.
    df = spark.createDataFrame(
        [("12abc", "a@campus.example.edu", "$2b$x", "  x \t"), ("abc", "a@CAMPUS.example.edu", "plain", "y"), (" -3", None, None, None)],
        "n string, e string, c string, t string",
    )
    rows = df.select(
        leading_int(F.col("n")).alias("n"), ends_with_any(F.col("e"), ["@campus.example.edu"]).alias("ok"),
        is_hashed_credential(F.col("c")).alias("h"), trimmed(F.col("t")).alias("t"),
    ).collect()
    assert [(r.n, r.ok, r.h, r.t) for r in rows] == [(12, True, True, "x"), (None, False, False, "y"), (-3, False, False, None)]
