"""Positions of rows in a sort order, and exact percentiles, without a sort in one task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.sources.tables import new_location


def number_rows(df: DataFrame, order_by: list[str], column: str) -> DataFrame:
    """``df`` with each row's place in the order (from 1, NULLs first) as ``column``.

    The rows are range-partitioned on the sort key, sorted and written, and
    each written range numbers its own rows. The ranges' row counts (one row
    per shuffle partition) give their offsets. Rows equal in every sort column
    are spread by the hash of their columns and their place in the input.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_hash"), F.col("_place")]
    placed = (df.withColumn("_hash", F.xxhash64(*df.columns))
              .withColumn("_place", F.monotonically_increasing_id()))
    path = new_location(spark, "numbered")
    (placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .withColumn("_row", F.monotonically_increasing_id()).drop("_hash", "_place").write.parquet(path))
    # the row number's upper bits are its range, the lower 33 its place there
    numbered = (spark.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
                .withColumn("_local", F.col("_row").bitwiseAND((1 << 33) - 1) + 1))
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).drop("_n")
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(column, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset", "_row"))


def exact_percentiles(values: DataFrame, wanted: dict[str, tuple[str, int]]) -> DataFrame:
    """One row with a column for each wanted percentile, given as (column, percent).

    Interpolates linearly at position 1 + p(n − 1) of the column's n sorted
    non-NULL values, which have two decimal places; the result is exact, with
    four. NULL when there are no values.
    """
    columns = sorted({c for c, _ in wanted.values()})
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(18,2)").alias("value"))
                      for c in columns])
    rows = number_rows(values.select(F.inline(pairs)).filter("value is not null"), ["measure", "value"], "place")
    spans = rows.groupBy("measure").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    placed = rows.join(F.broadcast(spans), "measure")  # as many rows as columns

    def percentile(column: str, percent: int):
        # position in hundredths: the value there and the one after it share the weight
        position = (F.col("n") - 1) * percent
        behind = F.pmod(position, F.lit(100))
        ahead = F.col("place") - F.col("first") - F.call_function("div", position, F.lit(100))
        weight = F.when(ahead == 0, 100 - behind).when(ahead == 1, behind)
        here = F.when(F.col("measure") == column, F.col("value") * weight.cast("decimal(3,0)"))
        return (F.sum(here) * F.lit(Decimal("0.01"))).cast("decimal(24,4)")

    return placed.agg(*[percentile(*w).alias(name) for name, w in wanted.items()])
