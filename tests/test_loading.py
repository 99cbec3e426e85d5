from decimal import Decimal

from pyspark.sql import functions as F

from brandpulse.operators.loading import accepted_tables, first_arrival, judged_metrics, settle_table
from tables import D, build, metric, model, ts


def test_first_arrival_earliest_then_other_columns_nulls_first(spark):
    rows = [metric(1, 1, 5, impressions=900, loaded=ts(9)),
            metric(1, 1, 5, impressions=800, loaded=ts(7)),
            metric(1, 1, 5, impressions=None, loaded=ts(7)),
            metric(1, 1, 6, impressions=10, loaded=ts(8))]
    t = build(spark, performance_metrics=rows)
    got = {r["metric_date"]: r["impressions"]
           for r in first_arrival(t["performance_metrics"]).collect()}
    assert got == {D(2024, 3, 5): None, D(2024, 3, 6): 10}


def test_key_conflicts_reject_all_and_repeats_collapse(spark):
    t = build(spark, creators=[(1, "Ann", "Beauty", 1, 1, "@a"), (1, "Ann", "Beauty", 1, 1, "@a"),
                               (2, "Bob", "Tech", 1, 1, "@b"), (2, "Bo", "Tech", 1, 1, "@b")])
    s = settle_table("creators", t["creators"], {})
    assert [r["creator_id"] for r in s.accepted.collect()] == [1]
    assert sorted(r["creator_name"] for r in s.rejected.collect()) == ["Bo", "Bob"]
    assert "creator_handle" not in s.accepted.columns


def test_unique_platform_name_is_exact(spark):
    t = build(spark, platforms=[(3, "YouTube"), (7, "youtube"), (8, "X"), (9, "X")])
    ids = sorted(r["platform_id"] for r in settle_table("platforms", t["platforms"], {}).accepted.collect())
    assert ids == [3, 7]


def test_rejection_cascades_to_children(spark):
    # The campaign's name is too long, so its collaboration and metrics go too.
    m = model(campaigns=[(1, 1, 1, "x" * 151, "Sponsored Post", "Awareness", D(2024, 3, 1),
                          D(2024, 3, 31), Decimal("20000.00"))])
    acc = accepted_tables(build(spark, **m))
    assert acc["campaigns"].count() == 0
    assert acc["collaborations"].count() == 0
    assert acc["collaboration_platforms"].count() == 0
    assert acc["performance_metrics"].count() == 0
    assert acc["creators"].count() == 1


def test_row_check_rejects_before_first_arrival(spark):
    # The earliest row has reach above impressions; the next row wins.
    rows = [metric(1, 1, 5, impressions=100, reach=200, loaded=ts(6)),
            metric(1, 1, 5, impressions=500, reach=300, loaded=ts(8))]
    acc = accepted_tables(build(spark, **model(metrics=rows)))
    assert [r["impressions"] for r in acc["performance_metrics"].collect()] == [500]


def test_dangling_product_rejects_campaign(spark):
    m = model(products=[])
    acc = accepted_tables(build(spark, **m))
    assert acc["campaigns"].count() == 0
    assert acc["brands"].count() == 1


def test_null_verified_stays_null(spark):
    acc = accepted_tables(build(spark, **model(metrics=[metric(1, 1, 5, verified=None)])))
    assert acc["performance_metrics"].select(F.col("is_verified").isNull()).first()[0]


def test_metric_rows_are_judged_in_one_pass(spark):
    late = metric(1, 1, 5, impressions=900, loaded=ts(9))
    rows = [metric(1, 1, 5), metric(1, 1, 5), late, late,  # stored once, refused once
            metric(9, 1, 5), metric(9, 1, 5),  # no such collaboration: each is refused
            metric(1, 1, 6, reach=2000), metric(1, 1, 6, reach=2000), metric(1, 1, 6, loaded=ts(20))]
    t = build(spark, **model(metrics=rows))
    judged = judged_metrics(t["performance_metrics"], t)
    found = sorted((r.collaboration_id, r.metric_date.day, r.impressions, *(r.rules or ["stored"])) for r in judged.collect())
    assert found == [(1, 5, 900, "first_arrival"), (1, 5, 1000, "stored"), *[(1, 6, 1000, "check:reach_le_impressions")] * 2, (1, 6, 1000, "stored"),
                     *[(9, 5, 1000, "foreign_key:collaboration_id")] * 2]
    assert judged.where("accepted").count() == 2
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1


def test_references_leave_metric_rows_where_they_are(spark):
    t = build(spark, **model(metrics=[metric(1, 1, 5), metric(9, 1, 5), metric(1, 9, 5)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accepted = settle_table("performance_metrics", t["performance_metrics"], t).accepted
        plan = accepted._jdf.queryExecution().executedPlan().toString().split("\n")
        assert [(r.collaboration_id, r.platform_id) for r in accepted.collect()] == [(1, 1)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # the metric rows are the left side of each join, so the first exchange in the plan is the last that they go through
    assert "REPARTITION_BY_COL" in next(line for line in plan if "Exchange" in line)
