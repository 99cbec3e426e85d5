"""Structured Streaming over the metric feed.

The feed delivers metric rows about in ``loaded_at`` order, restatements and
late rows included. Of each metric key (collaboration_id, platform_id,
metric_date) the first arrival counts: the earliest ``loaded_at``, ties broken
by the other columns. :func:`first_arrivals` keeps it per key in the
checkpointed state store. No watermark evicts state, because late rows must
count.

A later micro-batch can bring a better row for a key, for instance when rows
of one ``loaded_at`` are split between two. It is then stored as a new version,
readers take the best version of each key, and totals are corrected by taking
the replaced row away. So no result depends on where micro-batches are cut.

``foreachBatch`` writes each micro-batch's output to a folder named by its
batch id, replacing that folder if the batch is replayed after a failure;
readers take all batch folders together. That makes every sink exactly-once
without a transactional table format. Each folder starts with an empty batch
-1, so that a missing one is an error and never taken for a fresh start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.operators.kpi import KPI_COLUMNS, kpi_expressions, materialized_dimension
from brandpulse.operators.loading import first_arrival
from brandpulse.schema import PRIMARY_KEYS, SCHEMAS
from brandpulse.sources.tables import COMPACT

KEY = list(PRIMARY_KEYS["performance_metrics"])
METRIC_SCHEMA = SCHEMAS["performance_metrics"]
ORDER = ["loaded_at"] + [f.name for f in METRIC_SCHEMA.fields
                         if f.name not in KEY and f.name != "loaded_at"]
STATE_STORE = "spark.sql.streaming.stateStore"
# A micro-batch stores the keys that it changed, not the files of the whole state, and looks no key up only to count it.
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Per metric key the best row so far, as a native streaming aggregate
    (run in update mode, which emits the keys that got rows in the batch).

    ``_best`` also holds the time of the micro-batch that brought the row;
    ``_first`` and ``_last`` are those of the first and the latest rows of the
    key.
    """
    stamped = feed.withColumn("_batch_ts", F.current_timestamp())
    return stamped.groupBy(*KEY).agg(
        F.min(F.struct(*ORDER, "_batch_ts")).alias("_best"),
        F.min("_batch_ts").alias("_first"), F.max("_batch_ts").alias("_last"))


def new_versions(batch: DataFrame) -> DataFrame:
    """Rows that this micro-batch made the best of their key; ``replaces`` tells
    whether the key had another before."""
    return (batch.filter(F.col("_best._batch_ts") == F.col("_last"))
            .select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in ORDER],
                    (F.col("_first") < F.col("_last")).alias("replaces"))
            .select(*METRIC_SCHEMA.fieldNames(), "replaces"))


def changes(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The new rows of a stored micro-batch with ``change`` 1, and the rows that
    they replace with ``change`` -1.

    A replaced row was loaded at the same time as its better one or later, so
    only the stored files from that time on are read.
    """
    stored = read_batches(spark, path, VERSIONS)
    new = stored.filter(F.col("batch_id") == batch_id)
    better = new.filter("replaces")
    count, timeless, since = better.agg(F.count("*"), F.count_if(F.col("loaded_at").isNull()),
                                        F.min(F.unix_micros("loaded_at"))).first()
    rows = new.select(*METRIC_SCHEMA.fieldNames(), F.lit(1).alias("change"))
    if not count:
        return rows
    before = stored.filter(F.col("batch_id") < batch_id)
    if not timeless:
        before = before.filter(F.col("loaded_at") >= F.timestamp_micros(F.lit(since)))
    keys = better.select(*[F.col(c).alias(f"_{c}") for c in KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    replaced = first_arrival(before.join(keys, same, "left_semi").select(*METRIC_SCHEMA.fieldNames()))
    return rows.unionByName(replaced.withColumn("change", F.lit(-1)))


VERSIONS = T.StructType(METRIC_SCHEMA.fields + [T.StructField("replaces", T.BooleanType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path`` together, with their ``batch_id``."""
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])) \
        .parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.options(**COMPACT).mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _start_batches(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")


def run_stream(feed: DataFrame, out: str, sink: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Run the first-arrival stream over everything available, then stop.

    Stores the versions of each key under ``<out>/metrics`` and returns the
    first arrivals among them. ``sink`` receives each micro-batch's
    :func:`changes` and its batch id. The state is kept in RocksDB, so it may
    outgrow the executors' memory.
    """
    spark, path = feed.sparkSession, f"{out}/metrics"
    _start_batches(spark, path, VERSIONS)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        _write_batch(new_versions(batch), path, batch_id)
        if sink:
            sink(changes(spark, path, batch_id), batch_id)

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (first_arrivals(feed).writeStream.outputMode("update").foreachBatch(deliver)
                 .option("checkpointLocation", f"{out}/_checkpoint")
                 .trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    return first_arrival(read_batches(spark, path, VERSIONS).select(*METRIC_SCHEMA.fieldNames()))


def ingest_metrics(feed: DataFrame, out: str) -> DataFrame:
    """Store the first arrival of every key of ``feed`` under ``<out>/metrics``."""
    return run_stream(feed, out)


def signed_sum(value) -> tuple:
    """Sum of ``value`` over changes, and the number of values that are in it."""
    return F.sum(value * F.col("change")), F.sum(F.when(value.isNotNull(), F.col("change")).otherwise(0))


def daily_platform_totals(feed: DataFrame, out: str) -> DataFrame:
    """Per (platform_id, metric_date) totals of first-arrival rows.

    Each micro-batch appends its partial sums under ``<out>/daily``; the table
    is their sum, a small read-time aggregate.
    """
    inter = sum((F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in ("likes", "comments", "shares")), F.lit(0))
    impressions, clicks = signed_sum(F.col("impressions").cast("bigint")), signed_sum(F.col("clicks").cast("bigint"))
    sums = {"metric_rows": F.sum("change"), "total_impressions": impressions[0], "n_impressions": impressions[1],
            "total_clicks": clicks[0], "n_clicks": clicks[1], "total_interactions": F.sum(inter * F.col("change")),
            "unverified_rows": F.sum(F.when(~F.col("is_verified"), F.col("change")).otherwise(0))}
    schema = T.StructType().add("platform_id", T.LongType()).add("metric_date", T.DateType())
    for name in sums:
        schema = schema.add(name, T.LongType())
    spark = feed.sparkSession
    _start_batches(spark, f"{out}/daily", schema)

    def sink(changed: DataFrame, batch_id: int) -> None:
        part = changed.groupBy("platform_id", "metric_date").agg(*[e.cast("bigint").alias(c) for c, e in sums.items()])
        _write_batch(part, f"{out}/daily", batch_id)

    run_stream(feed, out, sink)
    total = read_batches(spark, f"{out}/daily", schema).groupBy("platform_id", "metric_date") \
        .agg(*[F.sum(c).alias(c) for c in sums])
    return total.select("platform_id", "metric_date", "metric_rows",
                        F.when(F.col("n_impressions") > 0, F.col("total_impressions")).alias("total_impressions"),
                        F.when(F.col("n_clicks") > 0, F.col("total_clicks")).alias("total_clicks"),
                        "total_interactions", "unverified_rows").orderBy("platform_id", "metric_date")


def settled_feed(feed: DataFrame) -> DataFrame:
    """The feed without rows that break a NOT NULL or CHECK rule; such rows
    are rejected by loading before first arrival is decided, so streams that
    must equal the KPI table drop them first."""
    from brandpulse.operators.validation import failed_rules, required_rules, row_rules
    rules = required_rules("performance_metrics") + row_rules("performance_metrics")
    return feed.filter(F.size(failed_rules(rules)) == 0)


def kpi_changes(changed: DataFrame, dims: DataFrame) -> DataFrame:
    """KPI rows of changed metric rows, joined to the static dimension
    (eligible collaborations × platform links), with ``platform_id`` and ``change``."""
    rows = (changed.filter(F.col("is_verified")).join(dims, ["collaboration_id", "platform_id"])
            .withColumn("campaign_duration_days",
                        F.datediff("end_date", "start_date").cast("int")))
    return rows.select("platform_id", "change", *[F.col(c) for c in KPI_COLUMNS[:33]],
                       *[e.alias(n) for n, e in kpi_expressions().items()])


MEASURES = ("engagement_rate", "ctr", "impressions", "unique_reach", "impressions_per_day")
PARTIALS = T.StructType(
    [T.StructField("platform_name", T.StringType()), T.StructField("collaboration_id", T.LongType()),
     T.StructField("kpi_rows", T.LongType())]
    + [T.StructField(f"sum_{m}", T.DecimalType(38, 2)) for m in MEASURES]
    + [T.StructField(f"n_{m}", T.LongType()) for m in MEASURES])


def _engagement_partials(kpi: DataFrame) -> DataFrame:
    """Additive partial sums per (platform_name, collaboration_id)."""
    sums = {"kpi_rows": F.sum("change")}
    for m in MEASURES:
        sums[f"sum_{m}"], sums[f"n_{m}"] = signed_sum(F.col(m))
    found = kpi.groupBy("platform_name", "collaboration_id").agg(*[e.alias(c) for c, e in sums.items()])
    return found.select(*[F.col(f.name).cast(f.dataType) for f in PARTIALS.fields])


def _merge_partials(parts: DataFrame) -> DataFrame:
    """Partials added up. Pairs whose rows were all replaced by rows without KPIs drop out."""
    keys = ["platform_name", "collaboration_id"]
    return (parts.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in PARTIALS.fields[2:]])
            .filter(F.col("kpi_rows") > 0))


def _engagement_report(state: DataFrame) -> DataFrame:
    from brandpulse.functions import ratio

    def mean_of(m: str):
        return ratio(F.sum(f"sum_{m}"), F.sum(f"n_{m}"), num_scale=2)

    def total(m: str):
        return F.when(F.sum(f"n_{m}") > 0, F.sum(f"sum_{m}").cast("bigint"))

    return (state.groupBy("platform_name")
            .agg(F.count("*").alias("total_collaborations"),
                 mean_of("engagement_rate").alias("avg_engagement_rate"), mean_of("ctr").alias("avg_ctr"),
                 total("impressions").alias("total_impressions"), total("unique_reach").alias("total_unique_reach"),
                 mean_of("impressions_per_day").alias("avg_impressions_per_day")))


def platform_engagement_stream(feed: DataFrame, t: dict[str, DataFrame], out: str) -> DataFrame:
    """Keep the platform engagement report current as metric rows arrive.

    The state is one row of additive partial sums per (platform,
    collaboration): each micro-batch folds the partials of its changed KPI rows
    into the previous batch's state (``<out>/state/batch_id=N``) and writes
    the report from it (``<out>/report/batch_id=N``). Work per batch follows
    the number of platform–collaboration pairs, not the history of rows. A
    replayed batch rebuilds its folders from batch N − 1, so restarts do not
    double count. The latest report folder is the current report.
    """
    spark = feed.sparkSession
    dims = materialized_dimension(t)
    _start_batches(spark, f"{out}/state", PARTIALS)
    report = _engagement_report(spark.createDataFrame([], PARTIALS)).schema
    _start_batches(spark, f"{out}/report", report)

    def state_of(batch_id: int) -> DataFrame:
        return spark.read.schema(PARTIALS).parquet(f"{out}/state/batch_id={batch_id}")

    def sink(changed: DataFrame, batch_id: int) -> None:
        parts = _engagement_partials(kpi_changes(changed, dims)).unionByName(state_of(batch_id - 1))
        _write_batch(_merge_partials(parts), f"{out}/state", batch_id)
        _write_batch(_engagement_report(state_of(batch_id)), f"{out}/report", batch_id)

    run_stream(settled_feed(feed), out, sink)
    # a batch without new versions left the report as it was
    latest = read_batches(spark, f"{out}/metrics", VERSIONS).agg(F.max("batch_id")).first()[0]
    return read_batches(spark, f"{out}/report", report).filter(F.col("batch_id") == (-1 if latest is None else latest)) \
        .drop("batch_id").orderBy(F.col("avg_engagement_rate").desc_nulls_first())


RATE = T.DecimalType(18, 2)
ALERTS = (T.StructType().add("platform_id", T.LongType()).add("collaboration_id", T.LongType())
          .add("creator_name", T.StringType()).add("campaign_name", T.StringType())
          .add("platform_name", T.StringType()).add("metric_date", T.DateType())
          .add("budget_utilisation_pct", RATE).add("engagement_rate", RATE).add("change", T.IntegerType()))


def red_flag_alerts_stream(feed: DataFrame, t: dict[str, DataFrame], out: str,
                           min_utilisation: float = 40, max_engagement: float = 9.75) -> DataFrame:
    """One alert per eligible KPI row with high budget use and low engagement.

    Each micro-batch writes the alerts it raises to ``<out>/alerts`` exactly
    once, with ``change`` 1. If a better row replaces the one behind an alert,
    the alert is written again with ``change`` -1, which withdraws it.
    """
    spark = feed.sparkSession
    dims = materialized_dimension(t)
    _start_batches(spark, f"{out}/alerts", ALERTS)

    def sink(changed: DataFrame, batch_id: int) -> None:
        alerts = kpi_changes(changed, dims).filter((F.col("budget_utilisation_pct") > min_utilisation)
                                                   & (F.col("engagement_rate") < max_engagement))
        _write_batch(alerts.select(*[F.col(f.name).cast(f.dataType) for f in ALERTS.fields]), f"{out}/alerts", batch_id)

    run_stream(settled_feed(feed), out, sink)
    alert = ALERTS.fieldNames()[:-1]
    return (read_batches(spark, f"{out}/alerts", ALERTS).groupBy(*alert).agg(F.sum("change").alias("change"))
            .filter(F.col("change") > 0).select(*alert[1:]))


__all__ = ["first_arrivals", "ingest_metrics", "daily_platform_totals",
           "platform_engagement_stream", "red_flag_alerts_stream"]
