"""Billing-side analytics: eligibility, last billed read, baseline, usage so far,
projection to the next read, and high-usage detection.

Billing tables use unpadded meter ids and text account numbers; the read
tables use zero-padded equipment numbers and numeric accounts. Keys are
normalised with built-in expressions before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import (as_text, round2, strip_leading_zeros, ts_literal,
                                       whole_days_between)

ACCOUNT = ["meter_id", "business_partner_number", "connection_contract_number"]


def eligible_high_usage(billing_reads: DataFrame, meters: DataFrame, endpoint_types: DataFrame,
                        reason: str = config.PERIODIC_REASON, region: str = config.HIGH_USAGE_REGION,
                        group: str = config.AMI_GROUP, active: str = config.ACTIVE_FLAG) -> DataFrame:
    """Periodic reads of active meters in the region whose endpoint type is in the group."""
    ids = endpoint_types.where(F.col("endpoint_group") == group).select(
        F.col("id").alias("end_point_type_1")).distinct()
    m = (meters.where((F.col("isactive") == active) & (F.col("region") == region))
         .join(ids, "end_point_type_1", "left_semi")
         .select("meter_id", "installation", "register", "business_partner_number",
                 "connection_contract_number"))
    reads = billing_reads.where(F.col("meter_reading_reason") == reason)
    return (reads.join(m, ["meter_id", "installation", "register"])
            .select("meter_id", "installation", "register", "business_partner_number",
                    "connection_contract_number", "meter_reading_time", "meter_reading_unit",
                    "consumption_gl"))


def eligible_projection(billing_reads: DataFrame, meters: DataFrame,
                        districts=config.PROJECTION_DISTRICTS, reason: str = config.PERIODIC_REASON,
                        endpoint: str = config.PROJECTION_ENDPOINT,
                        active: str = config.ACTIVE_FLAG) -> DataFrame:
    """Periodic reads of active meters in the chosen districts with the given endpoint type.

    Reads are matched to meters on the meter id only, so a read appears once
    per matching meter register.
    """
    wanted = [d.strip() for d in districts]
    m = (meters.where((F.col("isactive") == active) & F.col("district").isin(wanted)
                      & (F.col("end_point_type_1") == endpoint))
         .select("meter_id", "register", "business_partner_number", "connection_contract_number"))
    reads = billing_reads.where(F.col("meter_reading_reason") == reason).select(
        "meter_id", "meter_reading_time", "meter_reading_unit", "consumption_gl")
    return (reads.join(m, "meter_id")
            .select("meter_id", "register", "business_partner_number", "connection_contract_number",
                    "meter_reading_time", "meter_reading_unit", "consumption_gl"))


def last_billed_read(eligible: DataFrame) -> DataFrame:
    """Latest billed read per meter and account over all history."""
    return eligible.groupBy(*ACCOUNT).agg(F.max("meter_reading_time").alias("last_read_time"))


def next_read(read_schedule: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Earliest scheduled read date from the run date on, per reading unit."""
    today = config.as_date(as_of)
    return (read_schedule.where(F.col("scheduledmeterreadingdate") >= F.lit(today))
            .groupBy(F.col("meterreadingunit").alias("meter_reading_unit"))
            .agg(F.min("scheduledmeterreadingdate").alias("next_read_date")))


def usage_baseline(eligible: DataFrame, next_reads: DataFrame, as_of=config.DEFAULT_AS_OF,
                   months: int = config.HIGH_USAGE_MONTHS,
                   sigma: float = config.HIGH_USAGE_SIGMA) -> DataFrame:
    """Per meter register and account: billed total, mean, spread, limit, span and daily rate.

    Only reads of the last ``months`` months of units with a next read count.
    The limit is mean + sigma x population deviation from unrounded values.
    """
    since = config.months_before(as_of, months)
    reads = eligible.where(F.col("meter_reading_time") > ts_literal(since))
    reads = reads.join(next_reads, "meter_reading_unit")
    keys = ["meter_id", "register", "business_partner_number", "connection_contract_number",
            "next_read_date"]
    agg = reads.groupBy(*keys).agg(
        F.sum("consumption_gl").cast("decimal(38,3)").alias("total_consumption"),
        F.avg("consumption_gl").alias("_mean"),
        F.stddev_pop("consumption_gl").alias("_sd"),
        F.min("meter_reading_time").alias("start_date"),
        F.max("meter_reading_time").alias("end_date"))
    total_days = whole_days_between("end_date", "start_date")
    return agg.select(
        *keys, "total_consumption",
        round2("_mean").alias("avg_consumption"),
        round2("_sd").alias("std_dev_consumption"),
        round2(F.col("_mean").cast("double") + F.lit(sigma) * F.col("_sd")).alias("high_usage_limit"),
        total_days.alias("total_days"),
        F.when(total_days != 0, F.col("total_consumption").cast("double") / total_days)
        .alias("per_day_consumption"),
        "start_date", "end_date")


def daily_usage_keys(daily_rows: DataFrame) -> DataFrame:
    """Daily rows with billing-side keys: unpadded meter id and account as text."""
    return daily_rows.select(
        strip_leading_zeros("equipmentnumber").alias("meter_id"),
        F.col("businesspartnernumber").alias("business_partner_number"),
        as_text("contractaccount").alias("connection_contract_number"),
        "reading_datetime", "consumption")


def period_usage(daily_rows: DataFrame, last_reads: DataFrame) -> DataFrame:
    """Daily consumption after the last billed read, per meter and account."""
    rows = daily_usage_keys(daily_rows).join(last_reads, ACCOUNT)
    return (rows.where(F.col("reading_datetime") > F.col("last_read_time"))
            .groupBy(*ACCOUNT, "last_read_time")
            .agg(F.sum("consumption").cast("decimal(38,2)").alias("usage"),
                 F.max("reading_datetime").alias("last_reading_datetime")))


def usage_projection(usage: DataFrame, baseline: DataFrame, connection_contracts: DataFrame) -> DataFrame:
    """Usage so far plus the remaining days to the next read at the historical daily rate."""
    premises = connection_contracts.select(
        "business_partner_number", "connection_contract_number", "premise_id").distinct()
    base = baseline.select(*ACCOUNT, "next_read_date", "per_day_consumption")
    rows = (usage.join(base, ACCOUNT)
            .join(premises, ["business_partner_number", "connection_contract_number"]))
    days = whole_days_between(F.col("next_read_date").cast("timestamp_ntz"), "last_reading_datetime")
    rate = F.col("per_day_consumption")
    return rows.select(
        "business_partner_number", "premise_id", "connection_contract_number", "meter_id",
        F.to_date("last_read_time").alias("service_period_start"),
        F.col("next_read_date").alias("service_period_end"),
        F.col("usage").cast("decimal(18,2)").alias("curr_read_consumption"),
        F.to_date("last_reading_datetime").alias("curr_read_date"),
        round2(rate).alias("per_day_consumption"),
        days.alias("days_to_next_read"),
        (F.col("usage") + round2(days * rate)).cast("decimal(18,2)").alias("projected_consumption"),
    ).distinct()


def high_usage_alerts(usage: DataFrame, baseline: DataFrame,
                      floor: float = config.HIGH_USAGE_FLOOR) -> DataFrame:
    """Accounts whose usage since the last bill exceeds both their limit and the floor."""
    base = baseline.select(*ACCOUNT, "high_usage_limit")
    rows = usage.join(base, ACCOUNT)
    return (rows.where((F.col("usage") > F.col("high_usage_limit")) & (F.col("usage") > F.lit(floor)))
            .select(F.col("business_partner_number").alias("businesspartnernumber"),
                    F.col("connection_contract_number").alias("contractaccount"),
                    F.col("meter_id").alias("equipmentnumber"),
                    "last_read_time",
                    F.col("usage").cast("decimal(18,2)").alias("current_usage"),
                    "high_usage_limit")
            .distinct())
