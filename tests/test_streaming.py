"""Streaming jobs over a feed that the test writes, stopped and resumed."""

from pathlib import Path

from pyspark.sql import functions as F

from brandpulse.operators.loading import first_arrival
from brandpulse.schema import SCHEMAS
from brandpulse.streaming import feeds
from tables import metric, ts

SCHEMA = SCHEMAS["performance_metrics"]
FIRST = [metric(1, 1, 5, impressions=100, loaded=ts(6)), metric(1, 1, 5, impressions=90, loaded=ts(6)),
         metric(2, 1, 5, impressions=10, loaded=ts(6, 5)), metric(1, 2, 5, verified=False, loaded=ts(7))]
SECOND = [metric(1, 1, 5, impressions=5000, reach=10, loaded=ts(9)),   # restatement: ignored
          metric(3, 1, 4, impressions=70, reach=10, loaded=ts(20))]     # a late row counts


def _feed(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    feed = f"{scratch}/feed"
    _feed(spark, feed, FIRST, "a")
    first = feeds.ingest_metrics(_stream(spark, feed), f"{scratch}/out")
    assert first.count() == 3
    _feed(spark, feed, SECOND, "b")
    result = feeds.ingest_metrics(_stream(spark, feed), f"{scratch}/out")
    expected = first_arrival(spark.createDataFrame(FIRST + SECOND, SCHEMA))
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0
    assert result.filter((F.col("collaboration_id") == 1) & (F.col("platform_id") == 1)) \
        .first()["impressions"] == 90


def test_daily_totals_count_each_key_once(spark, scratch):
    feed = f"{scratch}/feed"
    _feed(spark, feed, FIRST, "a")
    _feed(spark, feed, SECOND, "b")
    rows = {(r["platform_id"], r["metric_date"].day): r for r in
            feeds.daily_platform_totals(_stream(spark, feed), f"{scratch}/out").collect()}
    assert rows[(1, 5)]["metric_rows"] == 2
    assert rows[(1, 5)]["total_impressions"] == 100
    assert rows[(2, 5)]["unverified_rows"] == 1
    assert rows[(1, 4)]["total_impressions"] == 70


def test_engagement_stream_after_restart_equals_batch_report(spark, scratch):
    from brandpulse.operators import reports
    from brandpulse.operators.kpi import kpi_summary
    from brandpulse.operators.loading import accepted_tables
    from brandpulse.operators.quality import cleaned_tables
    from tables import build, model
    rows = FIRST + SECOND + [metric(1, 1, 9, impressions=400, reach=100, likes=37, loaded=ts(12))]
    t = cleaned_tables(accepted_tables(build(spark, **model(metrics=rows))))
    t = {name: _stored(spark, df, f"{scratch}/tables/{name}") for name, df in t.items()}
    feed = f"{scratch}/feed"
    _feed(spark, feed, FIRST, "a")
    feeds.platform_engagement_stream(_stream(spark, feed), t, f"{scratch}/out")
    _feed(spark, feed, rows[len(FIRST):], "b")
    got = feeds.platform_engagement_stream(_stream(spark, feed), t, f"{scratch}/out")
    want = reports.platform_engagement(kpi_summary(t))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == 1


def _stored(spark, df, path):
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_where_batches_are_cut(spark, scratch):
    from brandpulse.operators import reports
    from brandpulse.operators.kpi import kpi_summary
    from brandpulse.operators.loading import accepted_tables
    from brandpulse.operators.quality import cleaned_tables
    from tables import build, model
    # the rows of one loaded_at stand in any order; the last one of day 5 is the first arrival
    rows = [metric(1, 1, 5, impressions=300, likes=1, loaded=ts(6)), metric(1, 1, 5, impressions=200, likes=2, loaded=ts(6)),
            metric(1, 1, 5, impressions=100, likes=3, loaded=ts(6)), metric(1, 1, 7, impressions=None, likes=0, loaded=ts(8)),
            metric(1, 1, 8, impressions=50, likes=0, loaded=ts(9)), metric(1, 1, 8, impressions=40, verified=False, loaded=ts(9))]
    t = cleaned_tables(accepted_tables(build(spark, **model(budget="1000.00", payment="900.00", metrics=rows))))
    t = {name: _stored(spark, df, f"{scratch}/tables/{name}") for name, df in t.items()}
    kpi = _stored(spark, kpi_summary(t), f"{scratch}/kpi")
    alerts = kpi.filter("budget_utilisation_pct > 40 and engagement_rate < 20").select(
        "collaboration_id", "creator_name", "campaign_name", "platform_name", "metric_date", "budget_utilisation_pct", "engagement_rate")
    first = first_arrival(spark.createDataFrame(rows, SCHEMA))
    totals = []
    for cut, parts in enumerate([[rows], [rows[:1], rows[1:2], rows[2:5], rows[5:]]]):
        feed, out = f"{scratch}/feed{cut}", f"{scratch}/out{cut}"
        for i, part in enumerate(parts):
            _feed(spark, feed, part, str(i))
        assert _same(feeds.ingest_metrics(_stream(spark, feed), f"{out}/ingest"), first)
        assert _same(feeds.platform_engagement_stream(_stream(spark, feed), t, f"{out}/report"), reports.platform_engagement(kpi))
        assert _same(feeds.red_flag_alerts_stream(_stream(spark, feed), t, f"{out}/alerts", max_engagement=20), alerts)
        totals.append(feeds.daily_platform_totals(_stream(spark, feed), f"{out}/daily").collect())
    assert totals[0] == totals[1] and [r.total_impressions for r in totals[0]] == [100, None, 40]


def test_empty_feed(spark, scratch):
    _feed(spark, f"{scratch}/feed", [], "a")
    assert feeds.ingest_metrics(_stream(spark, f"{scratch}/feed"), f"{scratch}/out").count() == 0


def test_micro_batches_store_the_changes_of_the_state(spark, scratch):
    before = {name: spark.conf.get(name, None) for name in feeds.STATE_SETTINGS}
    for name, rows in (("a", FIRST), ("b", SECOND)):
        _feed(spark, f"{scratch}/feed", rows, name)
    feeds.ingest_metrics(_stream(spark, f"{scratch}/feed"), f"{scratch}/out")
    stored = {path.name for path in Path(f"{scratch}/out/_checkpoint/state").rglob("2.*")}
    assert "2.changelog" in stored and "2.zip" not in stored
    assert {name: spark.conf.get(name, None) for name in feeds.STATE_SETTINGS} == before
