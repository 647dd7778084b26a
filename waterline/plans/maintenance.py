"""Stored-table jobs: load bounds, incremental restarts, window reloads, refreshes,
purges, and the run that executes the eight jobs in order.

Stored read tables are ``SnapshotTable``s partitioned by feed and day. Every
step stages its rows before publishing, touches only its own feed's
partitions, and leaves the table untouched when it has nothing new.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline import config
from waterline.functions.exprs import arrival_time, midnight, ts_literal
from waterline.operators import billing as bl
from waterline.operators import detect
from waterline.operators import loads as ld
from waterline.operators.delivery import AcceptingTransport
from waterline.plans import enrichment
from waterline.plans.alerts import HIGH_USAGE_URL, LEAK_URL, deliver_and_audit
from waterline.schemas import AUDIT_SCHEMA, NEXT_READ_SCHEMA, PROJECTION_SCHEMA, READS_SCHEMA
from waterline.session import saved, work_path
from waterline.sources.tables import Tables
from waterline.streaming.alerts import AlertEmitter
from waterline.tables.snapshot import CommitResult, SnapshotTable

AS_OF = config.DEFAULT_AS_OF
EARLIEST = dt.datetime(1900, 1, 1)


def watermarks(rows: DataFrame) -> DataFrame:
    """Per feed: midnight of the calendar day of the latest stored reading."""
    return rows.groupBy("feed").agg(midnight(F.max("reading_datetime")).alias("mark"))


def sink_watermark(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Load bound per feed over the combined hourly rows of both feeds."""
    from waterline.plans.loads import union_feeds
    return watermarks(union_feeds(spark, root, as_of))


def table_watermark(table: SnapshotTable, feed: str) -> dt.datetime | None:
    """The load bound of one feed in a stored table, or None for an empty feed.

    Only the newest day partition of the feed is scanned.
    """
    latest = table.manifest().where(F.col("p_feed") == feed).agg(F.max("p_day")).first()[0]
    if latest is None:
        return None
    row = watermarks(table.read(feed=feed, day_from=latest, day_to=latest)).first()
    return row["mark"] if row else None


def reads_table(spark: SparkSession, root: str) -> SnapshotTable:
    """A stored hourly or daily read table at ``root``."""
    return SnapshotTable(spark, root, READS_SCHEMA, partitioned=True)


def replace_tail(table: SnapshotTable, feed: str, mark: dt.datetime, batch: DataFrame,
                 skip_if_empty: bool = False) -> CommitResult:
    """Replace one feed's rows after ``mark`` with the batch rows after it."""
    return table.replace_range(feed, batch, after=mark, skip_if_empty=skip_if_empty)


def load_feed(table: SnapshotTable, feed: str, rows: DataFrame, mark: dt.datetime | None) -> CommitResult:
    """Write a load: rows after the mark replace the feed's tail; no mark means a full load."""
    return table.replace_range(feed, rows, after=mark or EARLIEST, skip_if_empty=mark is not None)


def restart_hourly_feed_b(table: SnapshotTable, feed_b: DataFrame, installations: DataFrame,
                          devices: DataFrame, contracts: DataFrame, as_of=AS_OF,
                          cadence: int = config.HOURLY_SECONDS) -> CommitResult:
    """Resume the hourly feed B load from the stored mark.

    Readings from one cadence before the mark on are scanned, so the first
    reading after the mark keeps its difference; only rows after the mark are
    written. Rows at or before the mark are never rewritten.
    """
    mark = table_watermark(table, "B")
    if mark is None:
        rows = ld.hourly_reads_b(feed_b, installations, devices, contracts, as_of)
        return load_feed(table, "B", rows, None)
    scan_from = mark - dt.timedelta(seconds=cadence)
    readings = ld.feed_b_readings(feed_b).where(F.col("reading_datetime") > ts_literal(scan_from))
    rows = ld.hourly_reads_b(feed_b, installations, devices, contracts, as_of, readings=readings)
    return replace_tail(table, "B", mark, rows, skip_if_empty=True)


CORRECTIONS_SCHEMA = ("feed string, headend_meter_id string, reading_datetime timestamp_ntz, change string, "
                      "old_consumption decimal(18,2), new_consumption decimal(18,2)")


def correct_late_readings(table: SnapshotTable, feed: str, feed_rows: DataFrame, readings: DataFrame,
                          hourly: Callable[[DataFrame], DataFrame], loaded_until: dt.datetime,
                          cadence: int = config.HOURLY_SECONDS) -> DataFrame:
    """Repair hours up to the stored mark that readings arrived too late for, and return what changed.

    ``feed_rows`` are the feed's rows with their arrival, ``readings`` the same rows in
    the form that ``hourly`` makes hourly rows of, and ``loaded_until`` is the arrival
    time up to which the table was loaded (rows without a readable one count as later).
    A reading changes at most the hours from its own time to one cadence later, so only
    the days around late readings are computed again, for their meters alone, and
    compared with the stored rows. Days on which a consumption differs are rewritten for
    these meters; all others stay as they are, and a second run finds nothing.
    """
    spark, mark = table.spark, table_watermark(table, feed)
    if mark is None:
        return spark.createDataFrame([], CORRECTIONS_SCHEMA)
    time, until = F.col("reading_datetime"), ts_literal(mark)
    in_time = F.coalesce(arrival_time("ingest_watermark") <= ts_literal(loaded_until), F.lit(False))
    ts = "reading_datetime" if feed == "A" else "read_date_time"
    late = feed_rows.where(~in_time & (F.col(ts) <= until)).select("meter_id", F.col(ts).alias("t"))
    changes_until = F.col("t") + F.make_dt_interval(secs=F.lit(cadence))
    touched = saved(late.select(F.col("meter_id").alias("headend_meter_id"), F.explode(F.array(F.to_date("t"), F.to_date(changes_until))).alias("day")).distinct(), "late-days")
    context = touched.select(F.col("headend_meter_id").alias("meter_id"), F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.where(time <= until).withColumn("day", F.to_date(time)).join(touched, ["headend_meter_id", "day"], "left_semi").drop("day")

    near = readings.withColumn("day", F.to_date(time)).join(context, ["meter_id", "day"], "left_semi").drop("day")
    fresh = saved(of_touched(hourly(near)), "late-hours")
    stored = of_touched(table.read(feed=feed, day_to=mark.date()))
    key = ["headend_meter_id", "reading_datetime"]
    old = stored.groupBy(*key).agg(F.max("consumption").alias("old_consumption"))
    new = fresh.groupBy(*key).agg(F.max("consumption").alias("new_consumption"))
    change = (F.when(F.col("old_consumption").isNull(), "added").when(F.col("new_consumption").isNull(), "removed").otherwise("changed"))
    found = saved(old.join(new, key, "full").where(~F.col("old_consumption").eqNullSafe(F.col("new_consumption")))
                  .select(F.lit(feed).alias("feed"), *key, change.alias("change"), "old_consumption", "new_consumption"), "corrections")

    days = found.select(F.to_date(time).alias("day")).distinct()

    def of_days(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.to_date(time)).join(days, "day", "left_semi").drop("day")

    table.upsert(feed, of_days(old.select(*key).union(new.select(*key)).distinct()), of_days(fresh))
    return found


def reload_daily_feed_a(table: SnapshotTable, feed_a: DataFrame, locations: DataFrame,
                        devices: DataFrame, contracts: DataFrame, end: dt.date,
                        lookback_days: int = -2, as_of=AS_OF) -> CommitResult:
    """Recompute feed A's daily rows for a recent window and replace that window.

    One extra day is read before the window so its first day keeps its
    difference; the table's feed A rows from the window start on are replaced.
    """
    start = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=lookback_days)
    rows = ld.daily_reads_a(feed_a, locations, devices, contracts, as_of, end, lookback_days - 1)
    return table.replace_range("A", rows, from_=start)


def purge_reads(table: SnapshotTable, cadence: int, as_of=AS_OF) -> CommitResult:
    """Retention and cadence purge of a stored read table."""
    return table.purge(config.retention_cutoff(as_of), cadence)


def full_refresh(table: SnapshotTable, rows: DataFrame) -> CommitResult:
    """Replace a whole derived table atomically, writing an empty table for an empty result."""
    return table.overwrite(rows)


JOBS = ("hourly_feed_a", "hourly_feed_b", "daily_feed_a", "daily_feed_b", "next_read",
        "usage_projection", "high_usage_alerts", "leak_alerts")


class JobFailed(RuntimeError):
    """A job of the run failed; earlier jobs' outputs stay committed."""

    def __init__(self, job: str, report: list[tuple[str, int]], cause: Exception):
        super().__init__(f"job {job} failed: {cause}")
        self.job, self.report, self.cause = job, report, cause


def run_jobs(spark: SparkSession, root: str, out: str, as_of=AS_OF,
             enabled: Iterable[str] = JOBS, transport: Callable | None = None,
             headers: dict[str, str] | None = None, repeat_alerts: bool = False) -> DataFrame:
    """Run the enabled jobs for one run date in their fixed order; report rows written by each.

    Outputs go to stored tables under ``out``: hourly and daily reads, readings
    that match no device or customer, next reads and projections. Hourly loads go
    on from the newest stored reading. Later jobs read the tables earlier jobs
    wrote. With a ``transport``, alerts not yet accepted for the run date are
    delivered and audited there too; without one they are only counted. With
    ``repeat_alerts`` every alert is sent again, accepted before or not.
    """
    enabled = set(enabled)
    unknown = enabled - set(JOBS)
    if unknown:
        raise ValueError(f"unknown jobs: {sorted(unknown)}")
    t = Tables(spark, root)
    today = config.as_date(as_of)
    hourly = reads_table(spark, f"{out}/hourly_reads")
    daily = reads_table(spark, f"{out}/daily_reads")
    next_reads = SnapshotTable(spark, f"{out}/next_read", NEXT_READ_SCHEMA, partitioned=False)
    projection = SnapshotTable(spark, f"{out}/projected_consumption", PROJECTION_SCHEMA,
                               partitioned=False)
    report: list[tuple[str, int]] = []

    def hourly_a() -> int:
        mark = table_watermark(hourly, "A")
        rows = ld.hourly_reads_a(t.feed_a, t.locations, t.devices, t.contracts, as_of, since=mark)
        n = load_feed(hourly, "A", rows, mark).rows_written
        quarantine("unmatched_readings", enrichment.unmatched_readings(spark, root, as_of))
        purge_reads(hourly, config.HOURLY_SECONDS, as_of)
        return n

    def hourly_b() -> int:
        mark = table_watermark(hourly, "B")
        rows = ld.hourly_reads_b(t.feed_b, t.installations, t.devices, t.contracts, as_of, since=mark)
        n = load_feed(hourly, "B", rows, mark).rows_written
        quarantine("unmatched_premise_readings", enrichment.unmatched_premise_readings(spark, root, as_of))
        purge_reads(hourly, config.HOURLY_SECONDS, as_of)
        return n

    def daily_window(feed: str, rows: DataFrame, lookback: int) -> int:
        start = dt.datetime(today.year, today.month, today.day) + dt.timedelta(days=lookback)
        n = daily.replace_range(feed, rows, from_=start).rows_written
        purge_reads(daily, config.DAILY_SECONDS, as_of)
        return n

    def daily_a() -> int:
        rows = ld.daily_reads_a(t.feed_a, t.locations, t.devices, t.contracts, as_of)
        return daily_window("A", rows, config.DAILY_LOOKBACK_FEED_A)

    def daily_b() -> int:
        rows = ld.daily_reads_b(t.feed_b, t.installations, t.devices, t.contracts, as_of)
        return daily_window("B", rows, config.DAILY_LOOKBACK_FEED_B)

    def quarantine(name: str, rows: DataFrame) -> None:
        full_refresh(SnapshotTable(spark, f"{out}/{name}", rows.schema, partitioned=False), rows)

    def send(alerts: DataFrame, alert_type: str, url: str) -> int:
        alerts = saved(alerts, f"{alert_type}-alerts")
        if transport is not None and repeat_alerts:
            audit = SnapshotTable(spark, f"{out}/alerts_audit", AUDIT_SCHEMA, partitioned=False)
            deliver_and_audit(alerts, alert_type, url, audit, as_of, transport, headers)
        elif transport is not None:
            AlertEmitter(spark, out, alert_type, url, transport, headers, as_of).emit(alerts)
        return alerts.count()

    def next_read_job() -> int:
        return full_refresh(next_reads, bl.next_read(t.read_schedule, as_of)).rows_written

    def projection_job() -> int:
        eligible = bl.eligible_projection(t.billing_reads, t.meters)
        baseline = bl.usage_baseline(eligible, next_reads.read(), as_of, config.PROJECTION_MONTHS)
        usage = bl.period_usage(daily.read(), bl.last_billed_read(eligible))
        rows = bl.usage_projection(usage, baseline, t.connection_contracts)
        return full_refresh(projection, rows).rows_written

    def high_usage_job() -> int:
        eligible = bl.eligible_high_usage(t.billing_reads, t.meters, t.endpoint_types)
        baseline = bl.usage_baseline(eligible, next_reads.read(), as_of)
        usage = bl.period_usage(daily.read(), bl.last_billed_read(eligible))
        return send(bl.high_usage_alerts(usage, baseline), "high_usage", HIGH_USAGE_URL)

    def leak_job() -> int:
        return send(detect.leak_alerts(hourly.read(), as_of), "leak", LEAK_URL)

    steps = {"hourly_feed_a": hourly_a, "hourly_feed_b": hourly_b, "daily_feed_a": daily_a,
             "daily_feed_b": daily_b, "next_read": next_read_job, "usage_projection": projection_job,
             "high_usage_alerts": high_usage_job, "leak_alerts": leak_job}
    for job in JOBS:
        if job not in enabled:
            continue
        try:
            report.append((job, int(steps[job]())))
        except Exception as err:
            raise JobFailed(job, report, err) from err
    return spark.createDataFrame(report, "job string, rows_written bigint")


def run_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Run all eight jobs into fresh tables under the shared work folder and report rows written."""
    return run_jobs(spark, root, work_path(spark, "run"), as_of)


STORED_TABLES = ("hourly_reads", "daily_reads", "next_read", "projected_consumption", "alerts_audit",
                 "unmatched_readings", "unmatched_premise_readings")


def stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """How many rows each table of a run's folder holds; 0 for one never written."""
    counts = None
    for name in STORED_TABLES:
        rows = SnapshotTable(spark, f"{out}/{name}", T.StructType(), partitioned=False).read()
        count = rows.agg(F.count(F.lit(1)).alias("rows_stored")).select(F.lit(name).alias("table_name"), "rows_stored")
        counts = count if counts is None else counts.unionByName(count)
    return counts


def nightly_run(spark: SparkSession, root: str, out: str, as_of=AS_OF, transport: Callable | None = None,
                headers: dict[str, str] | None = None) -> DataFrame:
    """One night's run on the tables under ``out``: all jobs, every alert posted and audited; returns ``stored_rows``.

    Without a transport the stand-in service that accepts every request is used.
    """
    run_jobs(spark, root, out, as_of, transport=transport or AcceptingTransport(), headers=headers, repeat_alerts=True)
    return stored_rows(spark, out)
