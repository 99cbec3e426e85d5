"""Reading and writing the model's tables.

Tables are Parquet, one folder or file per table under a common root, read
with their declared schema. Stored results are always written to a fresh
location under the session's shared checkpoint folder, so that no job ever
overwrites an input it is still reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from brandpulse.schema import SCHEMAS, TABLES

# Metric and KPI rows are stored with this codec. It takes a quarter less room than Spark's default and no more time.
COMPACT = {"compression": "zstd"}


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table under its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (the dialect written by the CSV export).
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(root, name))
    elif fmt == "csv":
        from brandpulse.sources.csv_export import read_csv
        return read_csv(spark, f"{root.rstrip('/')}/{name}", schema)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table (raw-only columns already dropped)."""
    from brandpulse.schema import stored_columns
    import pyspark.sql.types as T
    full = SCHEMAS[name]
    keep = stored_columns(name)
    schema = T.StructType([f for f in full.fields if f.name in keep])
    return spark.read.schema(schema).parquet(table_path(root, name))


def raw_tables(spark: SparkSession, root: str, names: tuple[str, ...] = TABLES) -> dict[str, DataFrame]:
    """All ten raw tables, lazily scanned."""
    return {n: read_table(spark, root, n) for n in names}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder). Only a single-machine session (``local`` master) without one
    gets a fresh scratch folder; on a cluster a machine-local path is not
    visible to every executor, so the setting is required there.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brandpulse-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3) "
            "before running jobs that store tables")
    return d.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder."""
    return f"{shared_dir(spark)}/brandpulse/{label}-{uuid.uuid4().hex[:12]}"
