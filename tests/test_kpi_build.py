"""The stored KPI table is written in one pass over the metric rows."""

from brandpulse.functions import ratio
from brandpulse.operators.kpi import LONGEST_METHOD, in_file_order, kpi_summary, short_methods
from brandpulse.operators.loading import settle_table
from pyspark.sql import functions as F
from tables import build, metric, model


def test_metric_rows_cross_the_network_once(spark):
    t = build(spark, performance_metrics=[metric(1, 1, 1)])
    settled = settle_table("performance_metrics", t["performance_metrics"], t, check_references=False).accepted
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = kpi_summary(t | {"performance_metrics": settled})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.split("\n")
    assert sum("REPARTITION_BY_COL" in line for line in lines) == 1
    assert not [line for line in lines if "hashpartitioning(" in line and "metric_date" in line]


def test_goal_to_partition_by_is_never_null(spark):
    kpi = in_file_order(kpi_summary(build(spark)))
    assert not kpi.schema["goal"].nullable and kpi.schema["campaign_goal"].nullable


def test_method_length_is_put_back(spark):
    before = spark.conf.get(LONGEST_METHOD)
    with short_methods(spark):
        assert spark.conf.get(LONGEST_METHOD) == "8000"
    assert spark.conf.get(LONGEST_METHOD) == before


def test_ratios_round_half_away_from_zero_for_all_signs(spark):
    rows = spark.createDataFrame([(n, d) for n in (-5, -1, 0, 1, 5) for d in (-8, -2, 2, 8)], "n bigint, d bigint")
    for wide in (True, False):
        found = rows.select("n", "d", ratio(F.col("n"), F.col("d"), 0, wide=wide).alias("r")).collect()
        for n, d, r in found:
            size = (2 * abs(n) + abs(d)) // (2 * abs(d))
            assert int(r) == (size if n * d >= 0 else -size)
