"""CSV export in a spreadsheet-friendly dialect, and reading it back.

Dialect: comma separator, UTF-8, a header line, fields quoted only when they
hold a comma, quote or line break, quotes doubled inside quoted fields, CR LF
line ends, NULL as an empty field, no trimming, dates as yyyy-MM-dd, decimals
in plain notation, booleans as true/false. Each table is one folder of part
files written in parallel; row counts come from an observation on the write
itself, not from a second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _field(field: T.StructField) -> Column:
    """A value as it stands in the file: quoted if it holds a comma, a quote or a line break."""
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, T.TimestampType):
        text = F.date_format(field.name, CSV_OPTIONS["timestampFormat"])
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as one CSV folder and return the number of rows written.

    The lines are built here and written as text: Spark's CSV writer turns
    every line feed inside a value into the line end of the file. Each part
    file starts with the header, and so does the one of an empty table.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    header = ",".join(df.columns)
    line = F.concat_ws(",", *[_field(f) for f in df.schema.fields])
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of its task, so of its file
    lines = observed.select(F.when(first, F.concat(F.lit(header + CSV_OPTIONS["lineSep"]), line)).otherwise(line).alias("value"))
    lines.write.mode("errorifexists").option("lineSep", CSV_OPTIONS["lineSep"]).text(path)
    rows = int(obs.get["rows"])
    if rows == 0:
        empty = df.sparkSession.range(1).select(F.lit(header).alias("value"))
        empty.write.mode("append").option("lineSep", CSV_OPTIONS["lineSep"]).text(path)
    return rows


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` under ``schema``. Spark reads CR LF inside a value as a line feed."""
    opts = dict(CSV_OPTIONS)
    opts.pop("lineSep")  # the reader accepts CR LF and LF alike
    return spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", **opts).csv(path)
