"""Load jobs and the reading-level steps they are made of, as functions of (spark, root).

``root`` is the folder holding the input tables. Each function returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import as_text
from waterline.operators import loads as ld
from waterline.operators import readings as rd
from waterline.sources.tables import Tables

AS_OF = config.DEFAULT_AS_OF


def hourly_feed_a(spark: SparkSession, root: str, as_of=AS_OF, since: dt.datetime | None = None) -> DataFrame:
    """Hourly consumption rows of feed A: all that are retained, or those after ``since``."""
    t = Tables(spark, root)
    return ld.hourly_reads_a(t.feed_a, t.locations, t.devices, t.contracts, as_of, since=since)


def hourly_feed_b(spark: SparkSession, root: str, as_of=AS_OF, since: dt.datetime | None = None) -> DataFrame:
    """Hourly consumption rows of feed B: all that are retained, or those after ``since``."""
    t = Tables(spark, root)
    return ld.hourly_reads_b(t.feed_b, t.installations, t.devices, t.contracts, as_of, since=since)


def daily_feed_a(spark: SparkSession, root: str, as_of=AS_OF, end: dt.date | None = None,
                 lookback_days: int = config.DAILY_LOOKBACK_FEED_A) -> DataFrame:
    """Daily consumption rows of feed A over the lookback window before the end date."""
    t = Tables(spark, root)
    return ld.daily_reads_a(t.feed_a, t.locations, t.devices, t.contracts, as_of, end, lookback_days)


def daily_feed_b(spark: SparkSession, root: str, as_of=AS_OF, end: dt.date | None = None,
                 lookback_days: int = config.DAILY_LOOKBACK_FEED_B) -> DataFrame:
    """Daily consumption rows of feed B over the backfill window before the end date."""
    t = Tables(spark, root)
    return ld.daily_reads_b(t.feed_b, t.installations, t.devices, t.contracts, as_of, end, lookback_days)


def union_feeds(spark: SparkSession, root: str, as_of=AS_OF, since: dt.datetime | None = None) -> DataFrame:
    """The combined hourly table: both feeds' rows, matched by column name."""
    return hourly_feed_a(spark, root, as_of, since).unionByName(hourly_feed_b(spark, root, as_of, since))


def combined_daily(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The combined daily table: both feeds' daily rows."""
    return daily_feed_a(spark, root, as_of).unionByName(daily_feed_b(spark, root, as_of))


def unified_reads(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Both cadences in one table tagged with their interval type, identifiers as text."""
    def shape(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("read_interval_type"), "headend_meter_id", "functionallocation",
            "reading_datetime", "timezone", "reading_value", "unit_of_measure", "consumption",
            "read_interval", "equipmentnumber", as_text("installation").alias("installation"),
            "register", "logicalregisternumber", "businesspartnernumber",
            as_text("contractaccount").alias("contractaccount"),
            as_text("utilitiescontract").alias("contract"),
            F.col("regionalstructuregrouping").alias("district"))
    return shape(union_feeds(spark, root, as_of), "HOURLY").unionByName(
        shape(combined_daily(spark, root, as_of), "DAILY"))


def ordered_reads(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Hourly feed A rows in stored order, exposed as a position per head-end meter.

    Positions need one window over each meter's rows; a meter's hourly rows are
    bounded by the retention period.
    """
    order = ["reading_datetime", "register", "equipmentnumber", "businesspartnernumber",
             "contractaccount"]
    w = Window.partitionBy("headend_meter_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = hourly_feed_a(spark, root, as_of)
    return (rows.repartition(rd.partitions(rows), "headend_meter_id")
            .withColumn("position", F.row_number().over(w))
            .select("headend_meter_id", "position", "reading_datetime", "register", "equipmentnumber",
                    "businesspartnernumber", "contractaccount", "consumption"))


def normalize_feed_a(spark: SparkSession, root: str) -> DataFrame:
    """Feed A in the common reading layout."""
    return rd.normalize_feed_a(Tables(spark, root).feed_a)


def normalize_feed_b(spark: SparkSession, root: str) -> DataFrame:
    """Feed B in the common reading layout."""
    return rd.normalize_feed_b(Tables(spark, root).feed_b)


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Feed A readings that differ at most in arrival time, once."""
    return rd.dedupe_readings(normalize_feed_a(spark, root))


def _delta_readings(spark: SparkSession, root: str) -> DataFrame:
    fa = Tables(spark, root).feed_a
    return fa.where(F.col("reading_datetime").isNotNull()).select(
        "meter_id", "reading_datetime", "reading_value")


def consumption_delta(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed A readings with their register difference and seconds since the previous one."""
    rows = rd.consumption_delta(_delta_readings(spark, root), ["meter_id"])
    return rows.select("meter_id", "reading_datetime", "reading_value", "consumption",
                       F.col("read_interval").cast("bigint").alias("read_interval"))


def conform_reads(spark: SparkSession, root: str) -> DataFrame:
    """Register differences conformed to the stored types (NULL numbers as zero)."""
    return rd.conform_reads(consumption_delta(spark, root)).select(
        "meter_id", "reading_datetime", "reading_value", "consumption", "read_interval")


def cadence_purge(spark: SparkSession, root: str, seconds: int = config.HOURLY_SECONDS) -> DataFrame:
    """Conformed readings exactly one cadence after their predecessor."""
    return rd.cadence_purge(conform_reads(spark, root), seconds)


def last_reading_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each feed A meter's last reading of each calendar day; ties all survive."""
    rows = _delta_readings(spark, root).distinct()
    return rd.last_reading_per_day(rows, ["meter_id"]).select(
        "meter_id", F.to_date("reading_datetime").alias("reading_date"), "reading_datetime",
        "reading_value")


def incremental_scan(spark: SparkSession, root: str,
                     bound: dt.datetime = dt.datetime(2024, 2, 20)) -> DataFrame:
    """Feed B readings strictly after a load bound, in the common layout."""
    return rd.incremental_scan(normalize_feed_b(spark, root), bound)


def date_window(spark: SparkSession, root: str, end: dt.date = dt.date(2024, 2, 15),
                lookback_days: int = -2) -> DataFrame:
    """Feed A readings in the closed window of ``lookback_days`` before ``end``."""
    return rd.date_window(normalize_feed_a(spark, root), end, lookback_days)


def retention_purge(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Feed A readings at or after the retention cutoff of the run date."""
    return rd.retention_purge(normalize_feed_a(spark, root), as_of)
