"""The model's table chain as lazy plans: raw → stored → cleaned → KPI.

* **stored**: raw tables settled by the model's constraints
  (:mod:`brandpulse.operators.loading`).
* **cleaned**: stored tables with payments imputed and labels title-cased
  (:func:`brandpulse.operators.quality.cleaned_tables`).
* **KPI**: the enriched fact table (:func:`brandpulse.operators.kpi.kpi_summary`).

These functions only build plans; nothing runs until an action. Jobs that
store tables (:mod:`brandpulse.plans.jobs`) write each stage once and read it
back, which cuts the lineage between stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators.kpi import kpi_summary
from brandpulse.operators.loading import accepted_tables, settle_table
from brandpulse.operators.quality import cleaned_tables
from brandpulse.schema import TABLES
from brandpulse.sources.tables import COMPACT, new_location, raw_tables, table_path


def stored_tables(spark: SparkSession, raw_dir: str, check_metric_references: bool = True
                  ) -> dict[str, DataFrame]:
    return accepted_tables(raw_tables(spark, raw_dir), check_metric_references)


def clean_model(spark: SparkSession, raw_dir: str, check_metric_references: bool = True
                ) -> dict[str, DataFrame]:
    """Stored tables, then repaired as the cleaning job repairs them."""
    return cleaned_tables(stored_tables(spark, raw_dir, check_metric_references))


def kpi_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The KPI table over the raw tables under ``raw_dir``.

    Metric references are enforced by the KPI join itself (every metric row
    must meet its collaboration and platform), so the loader's separate
    reference check on metrics is skipped here.
    """
    return kpi_summary(clean_model(spark, raw_dir, check_metric_references=False))


def input_fingerprint(spark: SparkSession, raw_dir: str) -> tuple:
    """Number, total size, latest modification time and a hash of the files
    of the ten raw tables.

    One listing job with the ``binaryFile`` source; only file metadata
    columns are selected, so no file content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(raw_dir, n) for n in TABLES])
             .select("path", "length", "modificationTime"))
    row = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return tuple(str(v) for v in row)


_BUILDS: dict[tuple, str] = {}


def _built(spark: SparkSession, raw_dir: str, part: str, write: Callable[[str], None]) -> str:
    """Folder of a part of the model built from ``raw_dir``.

    Built by ``write`` when first needed, once per input snapshot and session, then reused.
    A changed input (files, sizes or times) gets a fresh build.
    """
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), input_fingerprint(spark, raw_dir), part)
    if key not in _BUILDS:
        out = new_location(spark, part)
        write(out)
        _BUILDS[key] = out
    return _BUILDS[key]


def stored_dimensions(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The stored cleaned tables for ``raw_dir`` (see :func:`_built`), without the metric rows."""
    from brandpulse.plans import jobs
    names = tuple(n for n in TABLES if n != "performance_metrics")
    out = _built(spark, raw_dir, "dimensions", lambda out: jobs.build_dims(spark, raw_tables(spark, raw_dir, names), out))
    return {n: spark.read.parquet(table_path(f"{out}/cleaned", n)) for n in names}


def stored_clean_model(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All ten stored cleaned tables for ``raw_dir`` (see :func:`_built`)."""
    t = stored_dimensions(spark, raw_dir)
    raw = raw_tables(spark, raw_dir, ("performance_metrics",))["performance_metrics"]
    out = _built(spark, raw_dir, "metrics", lambda out: settle_table("performance_metrics", raw, t).accepted.write.options(**COMPACT).parquet(out))
    return t | {"performance_metrics": spark.read.parquet(out)}


def stored_kpi(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored KPI table for ``raw_dir`` (see :func:`_built`).

    Metric rows go from the raw table into the KPI table in one job and cross the network once. As in
    :func:`kpi_rows`, the KPI join enforces their references.
    """
    from brandpulse.plans import jobs

    def write(out: str) -> None:
        t = stored_dimensions(spark, raw_dir)
        raw = raw_tables(spark, raw_dir, ("performance_metrics",))["performance_metrics"]
        metrics = settle_table("performance_metrics", raw, t, check_references=False).accepted
        jobs.write_kpi(kpi_summary(t | {"performance_metrics": metrics}), out)

    return jobs.read_kpi(spark, _built(spark, raw_dir, "kpi", write))
