"""Broken references are found without dealing the metric rows out by platform."""

from brandpulse.operators.validation import check_foreign_keys, violating_rows
from tables import build, metric


def test_each_broken_reference_is_told_apart(spark):
    t = build(spark, platforms=[(1, "One")], collaborations=[(1, None, None, "Post", None)],
              performance_metrics=[metric(1, 1, 1), metric(1, 2, 1), metric(3, 1, 1), metric(3, 2, 1), metric(None, 2, 1), metric(None, None, 2)])
    found = sorted((r.rule, r.key) for r in check_foreign_keys(t).where("table_name = 'performance_metrics'").collect())
    assert [rule for rule, _ in found] == ["foreign_key:collaboration_id"] * 2 + ["foreign_key:platform_id"] * 3
    tagged = {(r.collaboration_id, r.platform_id): [x for x in r.rules if x.startswith("foreign")] for r in violating_rows(t, "performance_metrics").collect()}
    assert tagged == {(1, 2): ["foreign_key:platform_id"], (3, 1): ["foreign_key:collaboration_id"],
                      (3, 2): ["foreign_key:collaboration_id", "foreign_key:platform_id"],
                      (None, 2): ["foreign_key:platform_id"], (None, None): []}


def test_metric_rows_are_not_dealt_out_by_platform_alone(spark):
    t = build(spark, performance_metrics=[metric(1, 1, 1)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = violating_rows(t, "performance_metrics")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_platform = [line for line in plan.split("\n") if "hashpartitioning(platform_id" in line]
    assert len(by_platform) <= 2  # the distinct pairs and the platforms, not the rows
