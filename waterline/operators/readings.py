"""Readings: normalise the feeds, deduplicate, difference a cumulative register.

A reading is a cumulative register value; consumption is its first difference
per meter. The difference needs each reading's predecessor in (time, value)
order. A single window over a whole meter would put every reading of a hot
meter into one task, so the predecessor is found in two bounded steps:

1. within each (meter, calendar day), by a window over that day only;
2. for the first reading of a day, from the last reading of the meter's
   previous reporting day, taken from a per-day summary (one row per meter-day,
   pre-aggregated before its shuffle) and a window over those summaries.

Both steps share one hash partitioning on (meter, day), so deduplication, the
day window and the summary reuse a single shuffle of the readings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import as_text, col, seconds_between, start_of_hour, ts_literal

DAY = "_day"
TASK_BYTES = 4 << 20  # of stored readings, some hundred thousand, whose days one task sorts

FEED_A_LAYOUT = ["meter_id", "transponder_id", "transponder_port", "functionallocation", "reading_value",
                 "unit_of_measure", "reading_datetime", "timezone", "battery_voltage", "ingest_watermark"]
FEED_B_LAYOUT = ["meter_id", "transponder_id", "transponder_port", "utilities_premise", "reading_value",
                 "unit_of_measure", "reading_datetime", "timezone", "battery_voltage", "ingest_watermark"]


def normalize_feed_a(feed_a: DataFrame) -> DataFrame:
    """Feed A in the common reading layout; the location number becomes text."""
    return feed_a.select(
        "meter_id", "transponder_id", "transponder_port",
        as_text("customer_id").alias("functionallocation"),
        "reading_value", "unit_of_measure", "reading_datetime", "timezone", "battery_voltage",
        "ingest_watermark")


def normalize_feed_b(feed_b: DataFrame) -> DataFrame:
    """Feed B in the common reading layout, with its fixed port, zone, unit and battery."""
    return feed_b.select(
        "meter_id",
        F.col("miu_serial_number").alias("transponder_id"),
        F.lit(config.FEED_B_PORT).alias("transponder_port"),
        as_text("account_id").alias("utilities_premise"),
        F.col("reading").alias("reading_value"),
        F.lit(config.FEED_B_UNIT).alias("unit_of_measure"),
        F.col("read_date_time").alias("reading_datetime"),
        F.lit(config.FEED_B_TIMEZONE).alias("timezone"),
        F.lit(config.FEED_B_BATTERY).alias("battery_voltage"),
        "ingest_watermark")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Readings that differ at most in arrival time count once."""
    cols = [c for c in readings.columns if c != "ingest_watermark"]
    return readings.select(*cols).distinct()


def date_window(readings: DataFrame, end: dt.date, lookback_days: int,
                ts: str = "reading_datetime") -> DataFrame:
    """Rows from midnight ``lookback_days`` before ``end`` to midnight starting ``end``, inclusive."""
    if lookback_days >= 0:
        raise ValueError("the lookback must be negative")
    hi = dt.datetime(end.year, end.month, end.day)
    lo = hi + dt.timedelta(days=lookback_days)
    return readings.where(F.col(ts).between(ts_literal(lo), ts_literal(hi)))


def incremental_scan(readings: DataFrame, bound: dt.datetime, ts: str = "reading_datetime") -> DataFrame:
    """Rows strictly after a load bound, whatever their arrival time."""
    return readings.where(F.col(ts) > ts_literal(bound))


def retention_purge(rows: DataFrame, as_of, months: int = config.RETENTION_MONTHS,
                    ts: str = "reading_datetime") -> DataFrame:
    """Rows at or after the first of the month ``months`` before the run date."""
    return rows.where(F.col(ts) >= ts_literal(config.retention_cutoff(as_of, months)))


def cadence_purge(rows: DataFrame, seconds: int, interval: str = "read_interval") -> DataFrame:
    """Rows exactly one cadence after their predecessor."""
    return rows.where(F.col(interval) == F.lit(seconds))


def _order(ts: str, value: str, ties: Sequence[str]):
    return [F.col(ts).asc(), F.col(value).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in ties]]


def partitions(rows: DataFrame) -> int:
    """Into how many partitions to shuffle rows, so that a task's share doesn't grow with the files they come from."""
    files = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(files.apply(k).stats().sizeInBytes()) for k in range(files.size())]
    known = sum(s for s in sizes if s < 1 << 60)  # rows that aren't read from files have no known size
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), known // TASK_BYTES)


def with_previous_reading(readings: DataFrame, key: Sequence[str], ts: str = "reading_datetime",
                          value: str = "reading_value", ties: Sequence[str] = (),
                          dedupe: bool = True, largest: bool = False) -> DataFrame:
    """Add ``prev_ts`` and ``prev_value``: the preceding reading of the same key.

    Readings are ordered by time, then value (NULL first), then ``ties``. With
    ``dedupe`` the rows are made distinct first, in the same shuffle; with
    ``largest`` only the largest value of each time is left, and no other column.
    """
    key = list(key)
    order_cols = [ts, value, *ties]
    # Key and day go as one struct, which is never NULL. So the join below can compare them
    # plainly and uses the shuffle and order that the readings already have.
    rest = [c for c in readings.columns if c not in key]
    base = (readings.select(F.struct(*key, F.to_date(ts).alias(DAY)).alias(DAY), *rest)
            .repartition(partitions(readings), DAY))
    if largest:
        base = base.groupBy(DAY, ts).agg(F.max(value).alias(value))
    elif dedupe:
        base = base.distinct()
    day_window = Window.partitionBy(DAY).orderBy(*_order(ts, value, ties))
    within = (base
              .withColumn("_first", F.row_number().over(day_window) == 1)
              .withColumn("_lag_ts", F.lag(ts).over(day_window))
              .withColumn("_lag_value", F.lag(value).over(day_window)))
    last_of_day = base.groupBy(DAY).agg(F.max(F.struct(*order_cols)).alias("_last"))
    days = Window.partitionBy(*[F.col(DAY)[c] for c in key]).orderBy(F.col(DAY)[DAY])
    carry = (last_of_day
             .withColumn("_carry", F.lag("_last").over(days))
             .select(DAY, F.col("_carry")[ts].alias("_carry_ts"), F.col("_carry")[value].alias("_carry_value")))
    joined = within.join(carry, DAY, "left")
    columns = [*key, ts, value] if largest else readings.columns
    return joined.select(
        *[F.col(DAY)[c].alias(c) if c in key else F.col(c) for c in columns],
        F.when(F.col("_first"), F.col("_carry_ts")).otherwise(F.col("_lag_ts")).alias("prev_ts"),
        F.when(F.col("_first"), F.col("_carry_value")).otherwise(F.col("_lag_value")).alias("prev_value"))


def with_previous_in_group(rows: DataFrame, key: Sequence[str], ts: str = "reading_datetime",
                           value: str = "reading_value", ties: Sequence[str] = ()) -> DataFrame:
    """Predecessor over a single window per key, for series known to be short (one row per day)."""
    w = Window.partitionBy(*key).orderBy(*_order(ts, value, ties))
    return rows.withColumn("prev_ts", F.lag(ts).over(w)).withColumn("prev_value", F.lag(value).over(w))


def add_delta(rows: DataFrame, ts: str = "reading_datetime", value: str = "reading_value") -> DataFrame:
    """``consumption`` = value minus the previous value, rounded to two places half away
    from zero; ``read_interval`` = seconds since the previous reading. NULL when there is
    no previous reading (or, for consumption, a NULL value); wrap-arounds stay negative."""
    return (rows
            .withColumn("consumption", F.round(F.col(value) - F.col("prev_value"), 2).cast("decimal(18,2)"))
            .withColumn("read_interval", seconds_between(ts, "prev_ts")))


def metered(value, previous) -> Column:
    """Water between two register values: their difference, with a full turn added where the register wrapped."""
    later, earlier = col(value), col(previous)
    wrapped = (earlier >= config.WRAP_FROM) & (later < config.WRAP_BELOW)
    return later - earlier + F.when(wrapped, F.lit(config.REGISTER_SIZE)).otherwise(F.lit(0))


def both_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Readings of both feeds that have a time and a value: feed, meter, time and value."""
    a = feed_a.select(F.lit("A").alias("feed"), "meter_id", "reading_datetime", "reading_value")
    b = feed_b.select(F.lit("B").alias("feed"), "meter_id", F.col("read_date_time").alias("reading_datetime"), F.col("reading").alias("reading_value"))
    return a.unionByName(b).where(F.col("reading_datetime").isNotNull() & F.col("reading_value").isNotNull())


def estimated_hours(readings: DataFrame, key: Sequence[str], max_gap_hours: int = config.MAX_BRIDGED_HOURS) -> DataFrame:
    """Consumption per key and clock hour, with the water between two readings spread evenly over the time between them.

    Readings further apart than ``max_gap_hours`` are not bridged. An hour is measured
    if the meter has readings at both its ends, otherwise ``estimated``. The hours of a
    meter add up to the differences of its readings.
    """
    ts, prev, hour = F.col("reading_datetime"), F.col("prev_ts"), F.col("hour_start")
    one_hour = F.make_dt_interval(hours=F.lit(1))
    length = F.timestamp_diff("MICROSECOND", prev, ts)
    spans = (with_previous_reading(readings, key, largest=True)
             .where(length <= max_gap_hours * config.HOURLY_SECONDS * 1_000_000)
             .withColumn("_used", metered("reading_value", "prev_value").cast("double") / length))
    first = start_of_hour("prev_ts")
    last = F.timestamp_diff("HOUR", first, ts - F.expr("INTERVAL '0.000001' SECOND")).cast("int")
    hours = (spans.withColumn("_nth", F.explode(F.sequence(F.lit(0), last)))
             .withColumn("hour_start", first + F.make_dt_interval(hours=F.col("_nth"))))
    shared = F.timestamp_diff("MICROSECOND", F.greatest(prev, hour), F.least(ts, hour + one_hour))
    parts = hours.select(*key, "hour_start", (F.col("_used") * shared).alias("_part"),
                         (prev == hour).alias("_opens"), (ts == hour + one_hour).alias("_closes"))
    return (parts.repartition(partitions(readings), *key, "hour_start").groupBy(*key, "hour_start")
            .agg(F.sum("_part").alias("consumption"), (~(F.bool_or("_opens") & F.bool_or("_closes"))).alias("estimated")))


def conform_reads(rows: DataFrame) -> DataFrame:
    """Stored-table types: NULL value, consumption and interval become 0; interval as int."""
    return (rows
            .withColumn("reading_value", F.coalesce(F.col("reading_value"),
                                                    F.lit(0).cast("decimal(18,3)")))
            .withColumn("consumption", F.coalesce(F.col("consumption"), F.lit(0).cast("decimal(18,2)")))
            .withColumn("read_interval", F.coalesce(F.col("read_interval"), F.lit(0)).cast("int")))


def consumption_delta(readings: DataFrame, key: Sequence[str] = ("meter_id",),
                      ties: Sequence[str] = ()) -> DataFrame:
    """Distinct readings with their register difference and seconds since the previous one."""
    return add_delta(with_previous_reading(readings, key, ties=ties))


def last_reading_per_day(readings: DataFrame, key: Sequence[str] = ("meter_id",),
                         ts: str = "reading_datetime") -> DataFrame:
    """Readings at the latest time of their key and calendar day; ties all survive."""
    w = Window.partitionBy(*key, DAY)
    dated = readings if DAY in readings.columns else readings.withColumn(DAY, F.to_date(ts))
    return (dated
            .withColumn("_latest", F.max(ts).over(w))
            .where(F.col(ts) == F.col("_latest"))
            .drop("_latest", DAY))
