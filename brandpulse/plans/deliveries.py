"""Appending deliveries of new rows to the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions import key_string
from brandpulse.plans.jobs import settle_once
from brandpulse.schema import DEFAULTS, PRIMARY_KEYS, SCHEMAS, TABLES, UNIQUE_KEYS
from brandpulse.sources.tables import new_location, read_stored_table, table_path


def append_delivery(spark: SparkSession, stored_dir: str, delivery: dict[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Check a delivery against the stored tables and append the rows that pass.

    Tables are settled parents first, by the rules for loading; a parent may be stored or come with the
    delivery. Rows whose key is stored already are rejected, so a delivery that comes again, or was cut
    short, adds only what is missing. Columns that the delivery leaves out get their default, else NULL. Rejected
    rows go to ``<out>/quarantine/<table>.parquet`` with their rules and key.

    Returns per table of the delivery the rows offered, appended, rejected (the others are identical
    repeats), appended with a default filled in, and stored afterwards.
    """
    out = out_dir or new_location(spark, "delivery")
    counts = []
    for name in (n for n in TABLES if n in delivery):
        stored = {n: read_stored_table(spark, stored_dir, n) for n in TABLES}
        given = delivery[name]
        filled = {c: v for c, v in DEFAULTS.get(name, {}).items() if c not in given.columns}
        offered = given.select(*[F.col(f.name) if f.name in given.columns else F.lit(filled.get(f.name)).cast(f.dataType).alias(f.name)
                                 for f in SCHEMAS[name].fields])
        offered.write.parquet(f"{out}/offered/{name}.parquet")
        offered = spark.read.schema(offered.schema).parquet(f"{out}/offered/{name}.parquet")
        new, known = offered, []
        for key in map(list, (PRIMARY_KEYS[name], *UNIQUE_KEYS.get(name, ()))):
            keys = stored[name].select(*key)
            known.append(new.join(keys, key, "left_semi").select(*offered.columns).withColumn("rules", F.array(F.lit(f"stored:{','.join(key)}"))))
            new = new.join(keys, key, "left_anti").select(*offered.columns)
        appending, refused = settle_once(name, new, stored, f"{out}/judged_metrics")
        appending.write.parquet(f"{out}/appended/{name}.parquet")
        accepted = spark.read.schema(appending.schema).parquet(f"{out}/appended/{name}.parquet")
        known = reduce(DataFrame.unionByName, known).withColumn("key", key_string(*PRIMARY_KEYS[name]))
        refused.unionByName(known).write.parquet(f"{out}/quarantine/{name}.parquet")
        accepted.write.mode("append").parquet(table_path(stored_dir, name))
        appended = accepted.count()
        counts.append((name, offered.count(), appended, spark.read.parquet(f"{out}/quarantine/{name}.parquet").count(),
                       appended if filled else 0, read_stored_table(spark, stored_dir, name).count()))
    return spark.createDataFrame(counts, "table_name string, rows_offered bigint, rows_appended bigint, rows_rejected bigint, "
                                         "rows_defaulted bigint, rows_stored bigint")
