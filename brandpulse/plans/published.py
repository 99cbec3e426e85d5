"""Tables under a fixed name that is switched from one version to the next in a single step.

A version consists of parts, each a table of its own in the catalog, and the name is a view over the
current ones. Parts are complete before the view names them, so readers see the old version or
the new one, whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from brandpulse.operators.kpi import KPI_COLUMNS, file_per_part, in_file_order, kpi_summary, short_methods
from brandpulse.operators.loading import METRIC_KEY, settle_table
from brandpulse.sources.tables import COMPACT, new_location

_made: set[str] = set()


def write_part(df: DataFrame, partition_by: str | None = None) -> str:
    """Store rows as a new table and return its name."""
    part = f"part_{uuid.uuid4().hex}"
    writer = df.write.options(**COMPACT).option("maxRecordsPerFile", 5_000_000)
    (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(part)
    _made.add(part)
    return part


def parts_of(spark: SparkSession, name: str) -> list[str]:
    """The parts of the current version, none if the name is new."""
    if not spark.catalog.tableExists(name):
        return []
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return properties["parts"].split(",")


def switch(spark: SparkSession, name: str, parts: list[str], columns: tuple[str, ...]) -> None:
    """Let ``name`` stand for ``parts``, and drop the parts that it replaces.

    Parts that another run made are left to those who run it: someone may still read them.
    """
    replaced = set(parts_of(spark, name)) - set(parts)
    rows = " UNION ALL ".join(f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {p}" for p in parts)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('parts' = '{','.join(parts)}') AS {rows}")
    for part in replaced & _made:
        spark.sql(f"DROP TABLE {part}")
        spark.sql(f"DROP TABLE IF EXISTS {part}_keys")
        _made.discard(part)


def publish(df: DataFrame, name: str) -> None:
    """Replace the table called ``name`` as a whole."""
    switch(df.sparkSession, name, [write_part(df)], tuple(df.columns))


def _write_kpi_part(t: dict[str, DataFrame], dimension: DataFrame | None) -> str:
    """KPI rows, and beside them the keys of all metric rows they were chosen from."""
    kpi = in_file_order(kpi_summary(t, dimension))
    with short_methods(kpi.sparkSession), file_per_part(kpi.sparkSession):
        part = write_part(kpi, "goal")
    t["performance_metrics"].select(*METRIC_KEY).write.options(**COMPACT).saveAsTable(f"{part}_keys")
    return part


def publish_kpi(spark: SparkSession, t: dict[str, DataFrame], name: str = "kpi_summary", dimension: DataFrame | None = None) -> DataFrame:
    """Build the KPI table from cleaned tables and replace the published one by it.

    ``dimension`` is as in :func:`brandpulse.operators.kpi.kpi_summary`, here and in :func:`refresh_kpi`.
    """
    switch(spark, name, [_write_kpi_part(t, dimension)], KPI_COLUMNS)
    return spark.table(name)


def refresh_kpi(spark: SparkSession, t: dict[str, DataFrame], batch: DataFrame, name: str = "kpi_summary",
                dimension: DataFrame | None = None) -> DataFrame:
    """Bring the published KPI table up to date with newly arrived metric rows.

    ``t`` are the cleaned tables that it was built from; of these only the dimensions are read. Rows
    whose key was known when it was built or last refreshed change nothing, so the same batch can come
    again. The others are added as one more part; the next whole build replaces them all.
    """
    parts = parts_of(spark, name)
    fresh = settle_table("performance_metrics", batch, t).accepted
    for part in parts:
        fresh = fresh.join(spark.table(f"{part}_keys"), list(METRIC_KEY), "left_anti")
    path = new_location(spark, "new-metrics")
    fresh.write.options(**COMPACT).parquet(path)
    fresh = spark.read.schema(fresh.schema).parquet(path)
    if not fresh.isEmpty():
        switch(spark, name, [*parts, _write_kpi_part(t | {"performance_metrics": fresh}, dimension)], KPI_COLUMNS)
    return spark.table(name)
