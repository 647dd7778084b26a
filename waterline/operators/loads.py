"""Hourly and daily consumption rows from the raw feeds.

Hourly rows: deduplicate, difference each meter's register over all its
readings, conform types, keep exact one-hour intervals inside retention, then
attach the device and customer valid on the run date.

Daily rows: inside a date window, keep each meter's last reading of each day,
difference those last readings day over day (before enrichment, so every
register and contract of a meter gets the same value), enrich, and keep exact
one-day intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import ts_literal
from waterline.operators import enrich, readings as rd
from waterline.schemas import READS_COLUMNS

FEED_A_KEYS = ["meter_id", "functionallocation", "reading_datetime", "reading_value",
               "unit_of_measure", "timezone"]
FEED_B_KEYS = ["meter_id", "utilities_premise", "reading_datetime", "reading_value"]
FEED_A_TIES = ["functionallocation", "unit_of_measure", "timezone"]
FEED_B_TIES = ["utilities_premise"]


def feed_a_readings(feed_a: DataFrame) -> DataFrame:
    """Feed A readings with a read time, reduced to the columns that identify a reading."""
    return (rd.normalize_feed_a(feed_a).where(F.col("reading_datetime").isNotNull())
            .select(*FEED_A_KEYS))


def feed_b_readings(feed_b: DataFrame) -> DataFrame:
    """Feed B readings with a read time, reduced to the columns that identify a reading."""
    return (rd.normalize_feed_b(feed_b).where(F.col("reading_datetime").isNotNull())
            .select(*FEED_B_KEYS))


def _purge(rows: DataFrame, cadence: int, as_of) -> DataFrame:
    return rd.retention_purge(rd.cadence_purge(rd.conform_reads(rows), cadence), as_of)


def _recent(readings: DataFrame, as_of, since: dt.datetime | None) -> DataFrame:
    """Readings from one hour before the first row wanted: a kept row's predecessor is never older."""
    first = max(since or dt.datetime.min, config.retention_cutoff(as_of))
    return readings.where(F.col("reading_datetime") >= ts_literal(first - dt.timedelta(seconds=config.HOURLY_SECONDS)))


def _output(rows: DataFrame, feed: str) -> DataFrame:
    cols = []
    for c in READS_COLUMNS:
        if c == "headend_meter_id":
            cols.append(F.col("meter_id").alias(c))
        elif c == "feed":
            cols.append(F.lit(feed).alias(c))
        elif c == "timezone" and feed == "B":
            cols.append(F.lit(config.FEED_B_TIMEZONE).alias(c))
        elif c == "unit_of_measure" and feed == "B":
            cols.append(F.lit(config.FEED_B_UNIT).alias(c))
        elif c == "utilities_premise" and feed == "A":
            cols.append(F.lit(None).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def hourly_deltas_a(readings: DataFrame) -> DataFrame:
    return rd.add_delta(rd.with_previous_reading(readings, ["meter_id"], ties=FEED_A_TIES))


def hourly_deltas_b(readings: DataFrame) -> DataFrame:
    return rd.add_delta(rd.with_previous_reading(readings, ["meter_id"], ties=FEED_B_TIES))


def hourly_reads_a(feed_a: DataFrame, locations: DataFrame, devices: DataFrame, contracts: DataFrame,
                   as_of=config.DEFAULT_AS_OF, readings: DataFrame | None = None,
                   since: dt.datetime | None = None) -> DataFrame:
    """Hourly consumption rows of feed A (feed 'A', no premise), complete after ``since``."""
    today = config.as_date(as_of)
    base = readings if readings is not None else feed_a_readings(feed_a)
    rows = _purge(hourly_deltas_a(_recent(base, as_of, since)), config.HOURLY_SECONDS, as_of)
    dim = enrich.location_dimension(locations, devices, contracts, today)
    return _output(enrich.enrich_by_location(rows, dim), "A")


def hourly_reads_b(feed_b: DataFrame, installations: DataFrame, devices: DataFrame,
                   contracts: DataFrame, as_of=config.DEFAULT_AS_OF,
                   readings: DataFrame | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Hourly consumption rows of feed B, enriched through the premise (feed 'B'), complete after ``since``."""
    today = config.as_date(as_of)
    base = readings if readings is not None else feed_b_readings(feed_b)
    rows = _purge(hourly_deltas_b(_recent(base, as_of, since)), config.HOURLY_SECONDS, as_of)
    dim = enrich.premise_dimension(installations, devices, contracts, today)
    return _output(enrich.enrich_by_premise(rows, dim), "B")


def daily_last_readings(readings: DataFrame, end: dt.date, lookback_days: int) -> DataFrame:
    """Distinct readings inside the window, reduced to each meter-day's last ones."""
    window = rd.date_window(readings, end, lookback_days)
    deduped = window.withColumn(rd.DAY, F.to_date("reading_datetime")) \
        .repartition(rd.partitions(window), "meter_id", rd.DAY).distinct()
    return rd.last_reading_per_day(deduped, ["meter_id"])


def daily_deltas(readings: DataFrame, end: dt.date, lookback_days: int, ties) -> DataFrame:
    last = daily_last_readings(readings, end, lookback_days)
    return rd.add_delta(rd.with_previous_in_group(last, ["meter_id"], ties=ties))


def daily_reads_a(feed_a: DataFrame, locations: DataFrame, devices: DataFrame, contracts: DataFrame,
                  as_of=config.DEFAULT_AS_OF, end: dt.date | None = None,
                  lookback_days: int = config.DAILY_LOOKBACK_FEED_A,
                  readings: DataFrame | None = None) -> DataFrame:
    """Daily consumption rows of feed A over ``lookback_days`` before ``end``."""
    today = config.as_date(as_of)
    end = end or today
    base = readings if readings is not None else feed_a_readings(feed_a)
    rows = _purge(daily_deltas(base, end, lookback_days, FEED_A_TIES), config.DAILY_SECONDS, as_of)
    dim = enrich.location_dimension(locations, devices, contracts, today)
    return _output(enrich.enrich_by_location(rows, dim), "A")


def daily_reads_b(feed_b: DataFrame, installations: DataFrame, devices: DataFrame,
                  contracts: DataFrame, as_of=config.DEFAULT_AS_OF, end: dt.date | None = None,
                  lookback_days: int = config.DAILY_LOOKBACK_FEED_B,
                  readings: DataFrame | None = None) -> DataFrame:
    """Daily consumption rows of feed B over ``lookback_days`` before ``end``."""
    today = config.as_date(as_of)
    end = end or today
    base = readings if readings is not None else feed_b_readings(feed_b)
    rows = _purge(daily_deltas(base, end, lookback_days, FEED_B_TIES), config.DAILY_SECONDS, as_of)
    dim = enrich.premise_dimension(installations, devices, contracts, today)
    return _output(enrich.enrich_by_premise(rows, dim), "B")
