"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from brandpulse.plans import queries
from brandpulse.sql import reference_sql
from compare import diff, duck, rows_of_spark, rows_of_sql
from folders import data_dir

SQL = reference_sql()
# Queries that run a stream or a multi-step job; covered at the smallest scale only.
SLOW = {"stream_platform_engagement", "stream_red_flag_alerts", "stream_daily_platform_totals",
        "stream_metric_ingest"}
IN_LIBRARY = {n for n in SQL if hasattr(queries, n)}


def _check(spark, folder, name):
    con = duck(data_dir(folder))
    a = rows_of_spark(getattr(queries, name)(spark, data_dir(folder)))
    b = rows_of_sql(con, SQL[name])
    assert a == b, diff(a, b)


@pytest.mark.parametrize("name", sorted(IN_LIBRARY))
def test_matches_reference_on_odd_tables(spark, name):
    _check(spark, "odd", name)


@pytest.mark.parametrize("name", sorted(IN_LIBRARY - SLOW))
def test_matches_reference_at_sf0_001(spark, name):
    _check(spark, "sf0.001", name)
