"""Reports over the stored read tables and the raw feeds.

Every report aggregates with partial (map-side) aggregation, so a hot key
costs one partial row per task before the shuffle. Per-meter windows run over
the hourly table, where a meter has at most one row per hour in retention.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import arrival_time, seconds_between, ts_literal
from waterline.operators import readings as rd
from waterline.operators.changes import RESULT as CHANGES
from waterline.operators.changes import change_points
from waterline.plans import loads
from waterline.session import saved
from waterline.sources.tables import Tables

AS_OF = config.DEFAULT_AS_OF
READING = ["feed", "headend_meter_id", "reading_datetime"]


def _once(rows: DataFrame, group: list[str]) -> DataFrame:
    """Each (feed, meter, time) once per group, with its consumption."""
    return rows.groupBy(*group, *READING).agg(F.max("consumption").alias("consumption"))


def daily_consumption_by_district(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Total daily consumption and reporting meters per regional grouping."""
    g = ["regionalstructuregrouping"]
    rows = _once(loads.combined_daily(spark, root, as_of), g)
    per_meter = rows.groupBy(*g, F.to_date("reading_datetime").alias("reading_date"), "feed",
                             "headend_meter_id").agg(F.sum("consumption").alias("c"))
    return per_meter.groupBy(*g, "reading_date").agg(
        F.sum("c").cast("decimal(38,2)").alias("total_consumption"), F.count(F.lit(1)).alias("meters"))


def hourly_load_profile(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Average hourly consumption by hour of day per regional grouping."""
    g = ["regionalstructuregrouping"]
    rows = _once(loads.union_feeds(spark, root, as_of), g)
    return rows.groupBy(*g, F.hour("reading_datetime").cast("int").alias("hour_of_day")).agg(
        F.avg(F.col("consumption").cast("double")).alias("avg_consumption"),
        F.count(F.lit(1)).alias("readings"))


def estimated_hourly_consumption(spark: SparkSession, root: str, max_gap_hours: int = config.MAX_BRIDGED_HOURS) -> DataFrame:
    """Hourly consumption per head-end meter without holes: missing and off-hour readings are bridged."""
    t = Tables(spark, root)
    return rd.estimated_hours(rd.both_feeds(t.feed_a, t.feed_b), ["feed", "meter_id"], max_gap_hours).select(
        "feed", "meter_id", "hour_start", "consumption", "estimated")


def minimum_night_flow(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Lowest hourly flow per meter and night (readings stamped 01:00 to 04:59)."""
    rows = loads.union_feeds(spark, root, as_of).where(F.hour("reading_datetime").between(1, 4))
    return rows.groupBy("feed", "headend_meter_id", F.to_date("reading_datetime").alias("night")).agg(
        F.min("consumption").alias("min_flow"),
        F.count_distinct("reading_datetime").cast("int").alias("night_hours"))


def leak_episodes(spark: SparkSession, root: str, as_of=AS_OF, min_flow: float = config.LEAK_MIN_FLOW,
                  min_hours: int = 24) -> DataFrame:
    """Unbroken runs of hourly readings all above the minimum flow, at least ``min_hours`` long."""
    rows = _once(loads.union_feeds(spark, root, as_of), [])
    w = Window.partitionBy("feed", "headend_meter_id").orderBy("reading_datetime")
    flowing = F.col("consumption") > F.lit(min_flow)
    prev_ts = F.lag("reading_datetime").over(w)
    prev_flowing = F.lag(flowing).over(w)
    continues = flowing & F.coalesce(prev_flowing, F.lit(False)) & \
        (seconds_between("reading_datetime", prev_ts) == config.HOURLY_SECONDS)
    starts = (flowing & ~F.coalesce(continues, F.lit(False))).cast("int")
    runs = (rows.withColumn("_start", starts)
            .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .where(flowing))
    return (runs.groupBy("feed", "headend_meter_id", "_run").agg(
        F.min("reading_datetime").alias("episode_start"), F.max("reading_datetime").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("consumption").cast("decimal(38,2)").alias("total_consumption"),
        F.min("consumption").alias("min_flow"))
        .where(F.col("hours") >= min_hours).drop("_run"))


def account_daily_usage(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Daily consumption per customer account, each meter reading counted once."""
    g = ["businesspartnernumber", "contractaccount"]
    rows = _once(loads.combined_daily(spark, root, as_of), g)
    per_meter = rows.groupBy(*g, F.to_date("reading_datetime").alias("reading_date"), "feed",
                             "headend_meter_id").agg(F.sum("consumption").alias("c"))
    return per_meter.groupBy(*g, "reading_date").agg(
        F.sum("c").cast("decimal(38,2)").alias("consumption"), F.count(F.lit(1)).alias("meters"))


def raw_readings(t: Tables) -> DataFrame:
    """Both raw feeds as (feed, meter_id, reading_datetime, reading_value, ingest_watermark)."""
    a = t.feed_a.select(F.lit("A").alias("feed"), "meter_id", "reading_datetime", "reading_value",
                        "ingest_watermark")
    b = t.feed_b.select(F.lit("B").alias("feed"), "meter_id",
                        F.col("read_date_time").alias("reading_datetime"),
                        F.col("reading").alias("reading_value"), "ingest_watermark")
    return a.unionByName(b).where(F.col("reading_datetime").isNotNull())


def meter_read_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, meter and day: on-the-hour times present, hours missing, off-grid times."""
    rows = raw_readings(Tables(spark, root)).select("feed", "meter_id", "reading_datetime").distinct()
    on_hour = F.date_trunc("hour", "reading_datetime") == F.col("reading_datetime")
    agg = rows.groupBy("feed", "meter_id", F.to_date("reading_datetime").alias("reading_date")).agg(
        F.count(F.when(on_hour, 1)).cast("int").alias("hours_present"),
        F.count(F.when(~on_hour, 1)).cast("int").alias("off_grid"))
    return agg.select("feed", "meter_id", "reading_date", "hours_present",
                      (F.lit(24) - F.col("hours_present")).cast("int").alias("hours_missing"), "off_grid")


def duplicate_reading_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Readings reported more than once for one time with different register values."""
    rows = raw_readings(Tables(spark, root))
    return (rows.groupBy("feed", "meter_id", "reading_datetime").agg(
        F.count_distinct("reading_value").cast("int").alias("distinct_values"),
        F.min("reading_value").alias("min_value"), F.max("reading_value").alias("max_value"),
        F.count(F.lit(1)).alias("row_count"))
        .where(F.col("distinct_values") >= 2))


def late_arrival_report(spark: SparkSession, root: str, late_hours: int = 24) -> DataFrame:
    """Per feed and reading day: rows, rows arriving over a day late, the worst delay, unparsed arrivals."""
    rows = raw_readings(Tables(spark, root)).withColumn("_arrival", arrival_time("ingest_watermark"))
    delay = F.timestamp_diff("MICROSECOND", F.col("reading_datetime"), F.col("_arrival"))
    hours = delay.cast("double") / F.lit(3_600_000_000.0)
    return rows.groupBy("feed", F.to_date("reading_datetime").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(delay > F.lit(late_hours * 3_600_000_000), 1)).alias("late_rows"),
        F.max(hours).alias("max_delay_hours"),
        F.count(F.when(F.col("_arrival").isNull(), 1)).alias("unparsed"))


def register_rollover_events(spark: SparkSession, root: str, wrap_from: float = 900000,
                             wrap_to: float = 100000) -> DataFrame:
    """Negative register differences in feed A, told apart as wrap-arounds or reversals."""
    fa = Tables(spark, root).feed_a.where(F.col("reading_datetime").isNotNull()).select(
        "meter_id", "reading_datetime", "reading_value")
    rows = rd.add_delta(rd.with_previous_reading(fa, ["meter_id"]))
    kind = F.when((F.col("prev_value") >= wrap_from) & (F.col("reading_value") < wrap_to),
                  F.lit("rollover")).otherwise(F.lit("reversal"))
    return rows.where(F.col("consumption") < 0).select(
        "meter_id", "reading_datetime", F.col("prev_value").alias("previous_value"), "reading_value",
        "consumption", kind.alias("kind"))


def stuck_registers(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7,
                    min_readings: int = 24) -> DataFrame:
    """Meters whose register has not moved for the last ``days`` days although they keep reporting."""
    since = config.as_timestamp(as_of) - dt.timedelta(days=days)
    rows = raw_readings(Tables(spark, root)).where(
        (F.col("reading_datetime") > ts_literal(since)) & F.col("reading_value").isNotNull())
    return (rows.groupBy("feed", "meter_id").agg(
        F.count_distinct("reading_datetime").cast("int").alias("readings"),
        F.count_distinct("reading_value").alias("_values"), F.min("reading_value").alias("reading_value"))
        .where((F.col("readings") >= min_readings) & (F.col("_values") == 1))
        .select("feed", "meter_id", "reading_value", "readings"))


def unit_mix_per_meter(spark: SparkSession, root: str) -> DataFrame:
    """Feed A meters reporting in more than one unit of measure (trimmed, case-insensitive)."""
    fa = Tables(spark, root).feed_a.where(F.col("unit_of_measure").isNotNull())
    unit = F.upper(F.trim("unit_of_measure"))
    return (fa.groupBy("meter_id").agg(F.array_sort(F.collect_set(unit)).alias("_units"),
                                       F.count(F.lit(1)).alias("row_count"))
            .where(F.size("_units") >= 2)
            .select("meter_id", F.array_join("_units", ",").alias("units"), "row_count"))


def _daily_values(spark: SparkSession, root: str, as_of) -> DataFrame:
    return _once(loads.combined_daily(spark, root, as_of), ["regionalstructuregrouping"])


def approx_consumption_quantiles(spark: SparkSession, root: str, as_of=AS_OF,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily consumption per regional grouping.

    Greenwald-Khanna summaries with relative rank error ``1 / accuracy``; every
    reported value is one of the group's values.
    """
    rows = _daily_values(spark, root, as_of)
    q = F.percentile_approx("consumption", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("regionalstructuregrouping").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("regionalstructuregrouping", "n",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_reporting_meters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters reporting per feed and day (HyperLogLog++)."""
    rows = raw_readings(Tables(spark, root))
    return rows.groupBy("feed", F.to_date("reading_datetime").alias("reading_date")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("meters"))


def heavy_hitter_locations(spark: SparkSession, root: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Locations holding a large share of feed A rows, from one pass that tracks a bounded number of them.

    Locations at or above ``share`` are found and those below half of it are not;
    the cut lies between the two, further away than the counts can err.
    """
    return heavy_hitters(Tables(spark, root).feed_a, "customer_id", share, tracked)


def heavy_hitters(rows: DataFrame, key: str, share: float, tracked: int = 10_000) -> DataFrame:
    """Keys with a large share of the rows that have one: key, est_rows, share."""
    found = rows.agg(F.expr(f"approx_top_k({key}, {int(2 / share)}, {tracked})").alias("top"), F.count(key).alias("n"))
    return (found.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= 0.75 * share * F.col("n"))
            .select(F.col("t.item").alias(key), F.col("t.count").alias("est_rows"), (F.col("t.count") / F.col("n")).alias("share")))


def daily_meter_sketches(spark: SparkSession, root: str, log_buckets: int = 14) -> DataFrame:
    """One small summary per feed and day of the meters that reported, as a HyperLogLog sketch."""
    t = Tables(spark, root)
    rows = (t.feed_a.select(F.lit("A").alias("feed"), F.to_date("reading_datetime").alias("day"), "meter_id")
            .unionByName(t.feed_b.select(F.lit("B").alias("feed"), F.to_date("read_date_time").alias("day"), "meter_id")))
    return rows.where(F.col("day").isNotNull()).groupBy("feed", "day").agg(F.hll_sketch_agg("meter_id", log_buckets).alias("meters"))


def meters_in_window(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Meters that reported in the ``days`` up to each day with a summary, merged from the summaries alone.

    Summaries of the same day are merged as well, so days can be added in parts, and
    adding a part twice changes nothing.
    """
    ends = sketches.select("feed", F.col("day").alias("end_date")).distinct()
    spread = sketches.select("feed", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("end_date"), "meters")
    return (spread.join(ends, ["feed", "end_date"], "left_semi").groupBy("feed", "end_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meters")))


def rolling_reporting_meters(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Approximate number of distinct meters reporting in the ``days`` up to each day, within 5 %."""
    return meters_in_window(saved(daily_meter_sketches(spark, root), "meter-sketches"), days)


def consumption_change_points(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """When the daily use of a meter shifted for good, with its usual use before and after.

    A meter's days are gathered into one row; the daily load window bounds their number.
    """
    days = (loads.combined_daily(spark, root, as_of)
            .groupBy("feed", "headend_meter_id", F.to_date("reading_datetime").alias("day"))
            .agg((F.max("consumption") * 100).cast("long").alias("hundredths")))
    series = days.groupBy("feed", "headend_meter_id").agg(F.sort_array(F.collect_list(F.struct("day", "hundredths"))).alias("days"))
    return series.mapInArrow(change_points, CHANGES)


def leak_rule_backtest(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 4), last: dt.date = dt.date(2024, 3, 1),
                       window_days: Sequence[int] = (1, 2, 3), flows: Sequence[int] = (2, 5, 10, 20), as_of=AS_OF) -> DataFrame:
    """How many accounts the leak rule would have alerted each midnight, for several windows and minimum flows.

    The lowest consumption of each account and day answers every window and flow.
    """
    account = ["businesspartnernumber", "contractaccount"]
    since = dt.datetime.combine(first, dt.time()) - dt.timedelta(days=max(window_days))
    midnight_after = F.date_add(F.to_date(F.col("reading_datetime") - F.expr("INTERVAL '0.000001' SECOND")), 1)
    days = (loads.union_feeds(spark, root, as_of, since).where(F.col("reading_datetime") > ts_literal(since))
            .groupBy(*account, midnight_after.alias("day")).agg(F.min("consumption").alias("least")))
    windows = days.withColumn("window", F.explode(F.lit(list(window_days))))
    nights = (windows.withColumn("run_date", F.explode(F.sequence("day", F.date_add("day", F.col("window") - 1))))
              .where(F.col("run_date").between(F.lit(first), F.lit(last)))
              .groupBy(*account, "window", "run_date").agg(F.min("least").alias("least")))
    order = Window.partitionBy(*account, "window").orderBy("run_date")
    night_before = F.when(F.lag("run_date").over(order) == F.date_sub("run_date", 1), F.lag("least").over(order))
    key = ["run_date", "window", "minimum_flow"]
    alerted = (nights.withColumn("before", night_before).withColumn("minimum_flow", F.explode(F.lit(list(flows))))
               .where(F.col("least") > F.col("minimum_flow")).groupBy(*key)
               .agg(F.count("*").alias("accounts"), F.count_if(~F.coalesce(F.col("before") > F.col("minimum_flow"), F.lit(False))).alias("new_accounts")))
    grid = (spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
            .withColumn("window", F.explode(F.lit(list(window_days)))).withColumn("minimum_flow", F.explode(F.lit(list(flows)))))
    return grid.join(alerted, key, "left").select("run_date", (F.col("window") * 24).cast("int").alias("window_hours"), F.col("minimum_flow").cast("int"),
                                                  *[F.coalesce(c, F.lit(0)).alias(c) for c in ("accounts", "new_accounts")])
