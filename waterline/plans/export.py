"""Run SQL text over the registered tables and export the result as standard CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline.schemas import INPUT_SCHEMAS
from waterline.session import work_path
from waterline.sources.tables import Tables

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "nullValue": "\u0000", "emptyValue": "", "timestampNTZFormat": TIME_FORMAT, "timestampFormat": TIME_FORMAT,
                "dateFormat": "yyyy-MM-dd"}


def unqualified(df: DataFrame) -> DataFrame:
    """Column names without their qualifier up to the first dot."""
    return df.toDF(*[c.split(".", 1)[1] if "." in c else c for c in df.columns])


def run_sql(spark: SparkSession, root: str, text: str, tables=tuple(INPUT_SCHEMAS)) -> DataFrame:
    """The rows of a query over the input tables, registered as views under their names."""
    Tables(spark, root).register_views(tables)
    return unqualified(spark.sql(text))


def _quoted(df: DataFrame) -> DataFrame:
    """Every non-NULL value as quoted text with quotes doubled; NULL stays NULL (an empty field)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(c, TIME_FORMAT)
        elif isinstance(f.dataType, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
        cols.append(F.when(c.isNotNull(), quoted).alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header: every value quoted, quotes doubled, NULL as an empty field.

    The header stands before the first row of each file's partition, whose number
    within the partition is 0. An empty result is a header alone.
    """
    quoted = _quoted(df)
    line = F.concat_ws(",", *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in quoted.columns])
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = quoted.select(line.alias("value")).select(F.when(first, F.concat(F.lit(header + "\n"), F.col("value"))).otherwise(F.col("value")).alias("value"))
    obs = Observation("lines")
    lines.observe(obs, F.count(F.lit(1)).alias("n")).write.option("lineSep", "\n").text(path)
    if not obs.get.get("n"):
        df.sparkSession.createDataFrame([(header,)], "value string").write.mode("append").text(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``write_csv`` back with the query's types."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


LEAK_EXPORT_SQL = ("SELECT a.event_type, a.businesspartnernumber, a.event_extra_info2, a.created_at "
                   "FROM alerts_audit a WHERE a.event_type = 'leakAlert'")


def sql_export_csv(spark: SparkSession, root: str, text: str = LEAK_EXPORT_SQL,
                   out: str | None = None) -> DataFrame:
    """Export a query's rows to CSV under ``out`` and return the rows read back from the files."""
    rows = run_sql(spark, root, text, ("alerts_audit",))
    out = out or work_path(spark, "export")
    write_csv(rows, out)
    return read_csv(spark, out, rows.schema)
