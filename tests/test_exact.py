from decimal import Decimal

from pyspark.sql import functions as F

from brandpulse.functions import mean, ratio, title_case, key_string


def one(spark, expr, schema="a bigint, b bigint", row=(23, 160)):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_ratio_rounds_ties_away_from_zero(spark):
    # 100 * 23 / 160 = 14.375 exactly; doubles would give 14.37
    assert one(spark, ratio(F.col("a"), F.col("b"), factor=100)) == Decimal("14.38")
    assert one(spark, ratio(F.col("a"), F.col("b"), factor=100, wide=False)) == Decimal("14.38")
    assert one(spark, ratio(-F.col("a"), F.col("b"), factor=100)) == Decimal("-14.38")
    assert one(spark, ratio(F.col("a"), -F.col("b"), factor=100)) == Decimal("-14.38")


def test_ratio_null_and_zero_denominator(spark):
    assert one(spark, ratio(F.col("a"), F.col("b")), row=(1, 0)) is None
    assert one(spark, ratio(F.col("a"), F.col("b")), row=(None, 3)) is None
    assert one(spark, ratio(F.col("a"), F.col("b")), row=(1, None)) is None


def test_ratio_with_scales(spark):
    schema = "a decimal(10,2), b decimal(12,2)"
    # 100 * 12.34 / 56.78 = 21.733...
    assert one(spark, ratio(F.col("a"), F.col("b"), num_scale=2, den_scale=2, factor=100),
               schema, (Decimal("12.34"), Decimal("56.78"))) == Decimal("21.73")
    # four places: 1000 * 0.5 / 3 = 166.6667
    assert one(spark, ratio(F.col("a"), F.col("b"), 4, num_scale=2, den_scale=2, factor=1000),
               schema, (Decimal("0.50"), Decimal("3.00"))) == Decimal("166.6667")


def test_mean_is_exact_not_six_place(spark):
    # 10,000 values of 1.01 and 10,001 of 1.00: the exact mean 1.00499.. rounds to 1.00
    rows = [(Decimal("1.01"),)] * 10000 + [(Decimal("1.00"),)] * 10001 + [(None,)]
    df = spark.createDataFrame(rows, "v decimal(18,2)")
    assert df.agg(mean(F.col("v"), 2)).first()[0] == Decimal("1.00")
    assert spark.createDataFrame([(None,)], "v decimal(18,2)").agg(mean(F.col("v"), 2)).first()[0] is None


def test_title_case(spark):
    cases = {"Sign-up Drive": "Sign-Up Drive", "TikTok": "Tiktok", "x (twitter)": "X (Twitter)",
             "  beauty ": "  Beauty ", "food & beverage": "Food & Beverage", "": "",
             "lead generation": "Lead Generation", "école-ÉCOLE": "École-École"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", title_case(F.col("v")).alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_key_string(spark):
    df = spark.createDataFrame([(12345678901, None, "2024-02-29")], "a bigint, b bigint, d string") \
        .withColumn("d", F.to_date("d"))
    assert df.select(key_string("a", "b", "d")).first()[0] == "12345678901||2024-02-29"


def test_ratio_keeps_scales_above_six(spark):
    x = one(spark, ratio(F.col("a"), F.col("b"), 12, precision=38), row=(1, 3))
    assert x == Decimal("0.333333333333")
