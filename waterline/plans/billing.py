"""Billing jobs: next reads, eligibility, baselines, usage so far, projection and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import as_text, strip_leading_zeros, ts_literal, whole_days_between
from waterline.operators import billing as bl
from waterline.operators import detect, enrich, readings
from waterline.plans import enrichment, loads
from waterline.sources.tables import Tables

AS_OF = config.DEFAULT_AS_OF


def next_read(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Next scheduled read date per reading unit, from the run date on."""
    return bl.next_read(Tables(spark, root).read_schedule, as_of)


def eligible_high_usage(spark: SparkSession, root: str) -> DataFrame:
    """Billing reads that count for high-usage alerts."""
    t = Tables(spark, root)
    return bl.eligible_high_usage(t.billing_reads, t.meters, t.endpoint_types)


def eligible_projection(spark: SparkSession, root: str,
                        districts=config.PROJECTION_DISTRICTS) -> DataFrame:
    """Billing reads that count for the usage projection."""
    t = Tables(spark, root)
    return bl.eligible_projection(t.billing_reads, t.meters, districts)


def last_billed_read(spark: SparkSession, root: str) -> DataFrame:
    """Last billed periodic read per meter and account, over all history."""
    return bl.last_billed_read(eligible_high_usage(spark, root))


def usage_baseline(spark: SparkSession, root: str, as_of=AS_OF,
                   months: int = config.HIGH_USAGE_MONTHS,
                   sigma: float = config.HIGH_USAGE_SIGMA) -> DataFrame:
    """Per-meter billing baseline over the trailing months, for high-usage alerts."""
    return bl.usage_baseline(eligible_high_usage(spark, root), next_read(spark, root, as_of),
                             as_of, months, sigma)


def period_usage(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Daily AMI usage after the last billed read, per meter and account."""
    return bl.period_usage(loads.combined_daily(spark, root, as_of), last_billed_read(spark, root))


def usage_projection(spark: SparkSession, root: str, as_of=AS_OF,
                     months: int = config.PROJECTION_MONTHS,
                     districts=config.PROJECTION_DISTRICTS) -> DataFrame:
    """Each eligible meter's consumption projected to the end of its billing period."""
    t = Tables(spark, root)
    eligible = eligible_projection(spark, root, districts)
    baseline = bl.usage_baseline(eligible, next_read(spark, root, as_of), as_of, months)
    usage = bl.period_usage(loads.combined_daily(spark, root, as_of), bl.last_billed_read(eligible))
    return bl.usage_projection(usage, baseline, t.connection_contracts)


def high_usage_alerts(spark: SparkSession, root: str, as_of=AS_OF,
                      sigma: float = config.HIGH_USAGE_SIGMA, months: int = config.HIGH_USAGE_MONTHS,
                      floor: float = config.HIGH_USAGE_FLOOR) -> DataFrame:
    """Accounts whose usage since the last bill exceeds their limit and the floor."""
    return bl.high_usage_alerts(period_usage(spark, root, as_of),
                                usage_baseline(spark, root, as_of, months, sigma), floor)


def leak_alerts(spark: SparkSession, root: str, as_of=AS_OF,
                window_hours: int = config.LEAK_WINDOW_HOURS,
                min_flow: float = config.LEAK_MIN_FLOW) -> DataFrame:
    """Accounts whose water never stopped running over the trailing window."""
    since = config.as_timestamp(as_of) - dt.timedelta(hours=window_hours)
    return detect.leak_alerts(loads.union_feeds(spark, root, as_of, since), as_of, window_hours, min_flow)


def _billing_to_meters(t: Tables) -> DataFrame:
    return t.billing_reads.join(t.meters.select(
        "meter_id", "installation", "register", "business_partner_number",
        "connection_contract_number", "district"), ["meter_id", "installation", "register"])


def top_consumers_per_district(spark: SparkSession, root: str, year: int = 2023,
                               top: int = 10) -> DataFrame:
    """The meters with the largest billed consumption in a calendar year, per district."""
    t = Tables(spark, root)
    lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    rows = (_billing_to_meters(t)
            .where((F.col("meter_reading_time") >= ts_literal(lo))
                   & (F.col("meter_reading_time") < ts_literal(hi))
                   & F.col("consumption_gl").isNotNull() & F.col("district").isNotNull())
            .groupBy("district", "meter_id")
            .agg(F.sum("consumption_gl").cast("decimal(38,3)").alias("total")))
    w = Window.partitionBy("district").orderBy(F.col("total").desc(), F.col("meter_id").asc())
    return (rows.withColumn("consumer_rank", F.row_number().over(w))
            .where(F.col("consumer_rank") <= top)
            .select("district", F.col("consumer_rank").cast("int"), "meter_id", "total"))


def account_usage_history(spark: SparkSession, root: str) -> DataFrame:
    """Billed consumption per account and calendar month."""
    t = Tables(spark, root)
    return (_billing_to_meters(t)
            .groupBy("business_partner_number", "connection_contract_number",
                     F.trunc("meter_reading_time", "month").alias("bill_month"))
            .agg(F.sum("consumption_gl").cast("decimal(38,3)").alias("billed"),
                 F.count(F.lit(1)).alias("reads")))


def billing_read_gaps(spark: SparkSession, root: str, as_of=AS_OF, limit_days: int = 45) -> DataFrame:
    """Active billing meters without a billed read in the last ``limit_days`` days, or never read."""
    t = Tables(spark, root)
    keys = ["meter_id", "installation", "register"]
    active = t.meters.where(F.col("isactive") == config.ACTIVE_FLAG).select(*keys).distinct()
    last = t.billing_reads.groupBy(*keys).agg(F.max("meter_reading_time").alias("last_read_time"))
    rows = active.join(last, keys, "left")
    days = whole_days_between(ts_literal(as_of), "last_read_time")
    return (rows.withColumn("days_since", days)
            .where(F.col("last_read_time").isNull() | (F.col("days_since") > limit_days))
            .select(*keys, "last_read_time", "days_since"))


def bill_vs_ami_reconciliation(spark: SparkSession, root: str, period_from: dt.datetime = dt.datetime(2024, 1, 1),
                               period_before: dt.date = dt.date(2024, 3, 1),
                               as_of=AS_OF) -> DataFrame:
    """Billed consumption per billing period next to the AMI daily usage of the same register.

    Each periodic read after a register's first ends a period that starts at
    the previous read. AMI usage is summed by a range join on the register's
    key plus the period bounds; the equality keys carry the join and the
    bounds are a residual filter.
    """
    t = Tables(spark, root)
    reads = (t.billing_reads.where(F.col("meter_reading_reason") == config.PERIODIC_REASON)
             .select("meter_id", "register", "meter_reading_time", "consumption_gl").distinct())
    w = Window.partitionBy("meter_id", "register").orderBy("meter_reading_time", "consumption_gl")
    periods = (reads.withColumn("period_start", F.lag("meter_reading_time").over(w))
               .where(F.col("period_start").isNotNull())
               .select("meter_id", "register", "period_start",
                       F.col("meter_reading_time").alias("period_end"),
                       F.col("consumption_gl").alias("billed"))
               .where((F.col("period_start") >= ts_literal(period_from))
                      & (F.col("period_end") < ts_literal(period_before))))
    daily = (loads.combined_daily(spark, root, as_of)
             .select(strip_leading_zeros("equipmentnumber").alias("meter_id"), "register",
                     "headend_meter_id", "reading_datetime", "consumption")
             .distinct()
             .groupBy("meter_id", "register", "headend_meter_id", "reading_datetime")
             .agg(F.max("consumption").alias("consumption")))
    pid = ["meter_id", "register", "period_start", "period_end"]
    spans = periods.select(*pid).distinct()
    matched = (spans.join(daily, ["meter_id", "register"])
               .where((F.col("reading_datetime") > F.col("period_start"))
                      & (F.col("reading_datetime") <= F.col("period_end")))
               .groupBy(*pid).agg(F.sum("consumption").alias("_ami")))
    out = periods.join(matched, pid, "left")
    ami = F.coalesce(F.col("_ami"), F.lit(0)).cast("decimal(38,2)")
    return out.select(*pid, "billed", ami.alias("ami_usage"),
                      (ami - F.col("billed")).cast("decimal(38,3)").alias("difference"))


def scheduled_billing_reads(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 1),
                            last: dt.date = dt.date(2024, 2, 29), as_of=AS_OF) -> DataFrame:
    """Each active register's AMI reading on its scheduled read dates; a date without one needs a manual read.

    The expected reads are laid out first and matched with the places whose meters can
    fill them. Readings come in reduced to the last of each meter and day.
    """
    t = Tables(spark, root)
    register = ["meter_id", "installation", "register"]
    slot = [*register, "scheduled_date"]
    dates = t.read_schedule.select(F.col("meterreadingunit").alias("meter_reading_unit"), F.col("scheduledmeterreadingdate").alias("scheduled_date")) \
        .where(F.col("scheduled_date").between(F.lit(first), F.lit(last))).distinct()
    slots = (t.meters.where(F.col("isactive") == config.ACTIVE_FLAG).select(*register)
             .join(t.billing_reads.select(*register, "meter_reading_unit").distinct(), register)
             .join(dates, "meter_reading_unit").select(*slot).distinct())

    def found(feed: str, readings: DataFrame, dimension: DataFrame, place: str) -> DataFrame:
        held = F.col("reading_datetime") >= ts_literal(first), F.col("reading_datetime") < ts_literal(last + dt.timedelta(days=1))
        latest = (readings.where(held[0] & held[1] & F.col("reading_value").isNotNull())
                  .groupBy("headend_meter_id", place, F.to_date("reading_datetime").alias("scheduled_date"))
                  .agg(F.max(F.struct("reading_datetime", "reading_value")).alias("read")))
        places = dimension.select(place, strip_leading_zeros("equipmentnumber").alias("meter_id"), "installation", "register").distinct()
        return (slots.join(places, register).join(latest, [place, "scheduled_date"])
                .groupBy(*slot, F.lit(feed).alias("feed"), "headend_meter_id").agg(F.max("read").alias("read")))

    today = config.as_date(as_of)
    a = t.feed_a.select(F.col("meter_id").alias("headend_meter_id"), as_text("customer_id").alias("functionallocation"), "reading_datetime", "reading_value")
    b = t.feed_b.select(F.col("meter_id").alias("headend_meter_id"), as_text("account_id").alias("utilities_premise"),
                        F.col("read_date_time").alias("reading_datetime"), F.col("reading").alias("reading_value"))
    reads = found("A", a, enrich.location_dimension(t.locations, t.devices, t.contracts, today), "functionallocation").unionByName(
        found("B", b, enrich.premise_dimension(t.installations, t.devices, t.contracts, today), "utilities_premise"))
    return slots.join(reads, slot, "left").select(*slot, "feed", "headend_meter_id", "read.reading_datetime", "read.reading_value")


def move_out_settlements(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 2, 29),
                         as_of=AS_OF) -> DataFrame:
    """What to bill customers who move out: the water metered from their last bill to their last day.

    An occupancy without readings needs a manual read. Only readings at the places of
    these occupancies are enriched, and each meter is summed up in one aggregation.
    """
    t = Tables(spark, root)
    who = ["equipmentnumber", "register", "businesspartnernumber", "contractaccount"]
    occupancy = [*who, "utilitiesmoveindate", "utilitiesmoveoutdate"]
    ended = t.contracts.select(*occupancy).where(F.col("utilitiesmoveoutdate").between(F.lit(first), F.lit(last))
                                                 & (F.col("utilitiesmoveoutdate") >= F.col("utilitiesmoveindate"))).distinct()
    reads = t.billing_reads.where(F.col("meter_reading_reason") == config.PERIODIC_REASON)
    billed = (ended.join(reads.select("meter_id", "register", "meter_reading_time"),
                         (strip_leading_zeros("equipmentnumber") == reads.meter_id) & (ended.register == reads.register), "left")
              .where("meter_reading_time IS NULL OR to_date(meter_reading_time) BETWEEN utilitiesmoveindate AND utilitiesmoveoutdate")
              .groupBy(*[ended[c] for c in occupancy]).agg(F.max("meter_reading_time").alias("last_billed_time")))
    settled = ended.join(billed, occupancy, "left")
    contracts = t.contracts.join(ended, who, "left_semi")
    since = F.col("reading_datetime") >= ts_literal(config.retention_cutoff(as_of))
    rows = enrichment.readings_as_of(t, contracts).where(since & F.col("reading_value").isNotNull())

    read = F.struct("reading_datetime", "reading_value")
    key = [*occupancy, "last_billed_time"]
    largest = rows.groupBy(*who, "feed", "headend_meter_id", "reading_datetime").agg(F.max("reading_value").alias("reading_value"))
    used = (settled.join(largest, who).where(F.to_date("reading_datetime").between(F.col("utilitiesmoveindate"), F.col("utilitiesmoveoutdate")))
            .groupBy(*key, "feed", "headend_meter_id")
            .agg(F.coalesce(F.max(F.when(F.col("reading_datetime") <= F.col("last_billed_time"), read)), F.min(read)).alias("opening"), F.max(read).alias("closing")))
    final = readings.metered("closing.reading_value", "opening.reading_value").cast("decimal(19,3)")
    return settled.join(used.drop("last_billed_time"), occupancy, "left").select(
        *key, "feed", "headend_meter_id", F.col("opening.reading_datetime").alias("opening_time"), F.col("opening.reading_value").alias("opening_value"),
        F.col("closing.reading_datetime").alias("closing_time"), F.col("closing.reading_value").alias("closing_value"), final.alias("final_usage"))
