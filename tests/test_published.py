"""The published KPI table, over small tables made up for the tests."""

import pytest
from pyspark.sql import functions as F
from tables import build, metric, model, ts

from brandpulse.operators.kpi import KPI_COLUMNS, kpi_summary, materialized_dimension
from brandpulse.plans import published


def test_replaced_as_a_whole_and_refreshed_once(spark):
    t = build(spark, **model(goal=""))
    kpi = published.publish_kpi(spark, t, "kpi_made")
    assert tuple(kpi.columns) == KPI_COLUMNS and [r.campaign_goal for r in kpi.collect()] == [""]
    (old,) = published.parts_of(spark, "kpi_made")
    batch = spark.createDataFrame([metric(1, 1, 5, impressions=7, loaded=ts(20)), metric(1, 1, 8), metric(1, 1, 8)], t["performance_metrics"].schema)
    for _ in range(2):
        assert published.refresh_kpi(spark, t, batch, "kpi_made").count() == 2
        assert len(published.parts_of(spark, "kpi_made")) == 2
    empty = published.publish_kpi(spark, t | {"performance_metrics": t["performance_metrics"].where(F.lit(False))}, "kpi_made")
    assert spark.table("kpi_made").columns == empty.columns == list(KPI_COLUMNS) and empty.count() == 0
    assert not spark.catalog.tableExists(old) and not spark.catalog.tableExists(f"{old}_keys")


def test_parts_of_other_runs_stay(spark, monkeypatch):
    published.publish(spark.range(3), "numbers_made")
    (old,) = published.parts_of(spark, "numbers_made")
    monkeypatch.setattr(published, "_made", set())
    published.publish(spark.range(5), "numbers_made")
    assert spark.table("numbers_made").count() == 5 and spark.table(old).count() == 3


@pytest.mark.parametrize("name", ["never_made"])
def test_new_name_has_no_parts(spark, name):
    assert published.parts_of(spark, name) == []


def test_two_builds_join_one_stored_dimension(spark):
    t = build(spark, **model())
    dimension = materialized_dimension(t)
    only_metrics = kpi_summary({"performance_metrics": t["performance_metrics"]}, dimension)
    assert only_metrics.collect() == kpi_summary(t).collect() != []


def test_refresh_joins_the_stored_dimension(spark):
    t = build(spark, **model())
    dimension = materialized_dimension(t)
    published.publish_kpi(spark, t, "kpi_joined_once", dimension)
    parents = {name: t[name] for name in ("collaborations", "platforms")}
    batch = spark.createDataFrame([metric(1, 1, 8)], t["performance_metrics"].schema)
    assert published.refresh_kpi(spark, parents, batch, "kpi_joined_once", dimension).count() == 2
