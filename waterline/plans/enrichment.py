"""Master-data jobs: point-in-time snapshots, enrichment, quarantines and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import as_text, strip_leading_zeros
from waterline.operators import enrich
from waterline.operators.groups import connected
from waterline.sources.tables import Tables

AS_OF = config.DEFAULT_AS_OF


def valid_devices(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Device registers installed on the run date, with whether the register is valid."""
    return enrich.valid_devices(Tables(spark, root).devices, config.as_date(as_of))


def valid_contracts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Who occupies each equipment register on the run date."""
    return enrich.valid_contracts(Tables(spark, root).contracts, config.as_date(as_of))


def enrich_by_location(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Feed A readings with the devices at their location and today's occupants."""
    t = Tables(spark, root)
    return enrich.enrich_readings_by_location(t.feed_a, t.locations, t.devices, t.contracts,
                                              config.as_date(as_of))


def enrich_by_premise(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Feed B readings with their water installation, valid device and occupant."""
    t = Tables(spark, root)
    return enrich.enrich_readings_by_premise(t.feed_b, t.installations, t.devices, t.contracts,
                                             config.as_date(as_of))


def enrich_as_of_reading(spark: SparkSession, root: str) -> DataFrame:
    """Readings of both feeds with the device and customer valid when each was taken."""
    t = Tables(spark, root)
    return readings_as_of(t, t.contracts)


def readings_as_of(t: Tables, contracts: DataFrame) -> DataFrame:
    """Readings of both feeds with the device and, of these contracts, the customer valid when each was taken."""
    columns = ["headend_meter_id", "utilities_premise", "functionallocation", "reading_datetime", "reading_value",
               *enrich.DEVICE_COLS, *enrich.CONTRACT_COLS]
    a = enrich.enrich_as_of_reading(
        t.feed_a.select(F.col("meter_id").alias("headend_meter_id"), as_text("customer_id").alias("functionallocation"), "reading_datetime", "reading_value"),
        enrich.location_periods(t.locations, t.devices, contracts), "functionallocation")
    b = enrich.enrich_as_of_reading(
        t.feed_b.select(F.col("meter_id").alias("headend_meter_id"), as_text("account_id").alias("utilities_premise"),
                        F.col("read_date_time").alias("reading_datetime"), F.col("reading").alias("reading_value")),
        enrich.premise_periods(t.installations, t.devices, contracts), "utilities_premise")
    a = a.withColumn("utilities_premise", F.lit(None).cast("string"))
    return a.select(F.lit("A").alias("feed"), *columns).unionByName(b.select(F.lit("B").alias("feed"), *columns))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with the group that shared partners, account numbers and premises put them in.

    Rows with the same account number always belong together, so groups are sought
    among account numbers, which meet at partners and premises.
    """
    rows = Tables(spark, root).connection_contracts
    number, partner, premise = "connection_contract_number", "business_partner_number", "premise_id"
    meeting = F.explode(F.array(F.struct(F.lit("partner").alias("kind"), F.col(partner).alias("id")),
                                F.struct(F.lit("premise").alias("kind"), F.col(premise).alias("id"))))
    links = rows.select(F.col(number).alias("node"), meeting.alias("hub")).where("hub.id IS NOT NULL")
    groups = connected(links).select(F.col("node").alias(number), F.col("label").alias("group_id"))
    accounts = rows.select(partner, number).distinct().join(groups, number)
    sizes = accounts.groupBy("group_id").agg(F.count("*").alias("accounts"))
    places = rows.join(groups, number).groupBy("group_id").agg(F.count_distinct(premise).alias("premises"))
    return accounts.join(sizes.join(places, "group_id"), "group_id").select(partner, number, "group_id", "accounts", "premises")


def unmatched_readings(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Feed A readings that enrichment drops, with the first reason each fails."""
    t = Tables(spark, root)
    return enrich.unmatched_location_readings(t.feed_a, t.locations, t.devices, t.contracts,
                                              config.as_date(as_of))


def unmatched_premise_readings(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Feed B readings that premise enrichment drops, with the first reason each fails."""
    t = Tables(spark, root)
    return enrich.unmatched_premise_readings(t.feed_b, t.installations, t.devices, t.contracts,
                                             config.as_date(as_of))


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded equipment numbers mapped to the unpadded meter ids of the billing tables."""
    t = Tables(spark, root)
    eq = t.devices.select("equipmentnumber").unionByName(t.contracts.select("equipmentnumber"))
    return eq.distinct().select("equipmentnumber", strip_leading_zeros("equipmentnumber").alias("meter_id"))


def account_key_mismatches(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Active billing meters whose partner or account differs from today's valid contract."""
    t = Tables(spark, root)
    cons = enrich.valid_contracts(t.contracts, config.as_date(as_of)).select(
        strip_leading_zeros("equipmentnumber").alias("meter_id"), "register", "businesspartnernumber",
        "contractaccount")
    m = t.meters.where(F.col("isactive") == config.ACTIVE_FLAG).select(
        "meter_id", "register", "business_partner_number", "connection_contract_number")
    pairs = m.join(cons, ["meter_id", "register"])
    differs = (~F.col("business_partner_number").eqNullSafe(F.col("businesspartnernumber"))
               | F.col("businesspartnernumber").isNull() | F.col("business_partner_number").isNull()
               | ~F.col("connection_contract_number").eqNullSafe(as_text("contractaccount"))
               | F.col("contractaccount").isNull() | F.col("connection_contract_number").isNull())
    return pairs.where(differs).select("meter_id", "register", "business_partner_number",
                                       "connection_contract_number", "businesspartnernumber",
                                       "contractaccount")


def device_exchange_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each device register linked to the earlier equipment at the same installation and register."""
    d = Tables(spark, root).devices
    w = Window.partitionBy("installation", "register").orderBy(
        F.col("devicevaliditystartdate").asc_nulls_first(), F.col("equipmentnumber").asc_nulls_first())
    prev_end = F.lag("devicevalidityenddate").over(w)
    gap = F.datediff(F.col("devicevaliditystartdate"), prev_end) - 1
    return d.select(
        "installation", "register", "equipmentnumber",
        F.row_number().over(w).cast("int").alias("chain_position"),
        F.first("equipmentnumber").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("first_equipment"),
        F.lag("equipmentnumber").over(w).alias("previous_equipment"),
        gap.cast("int").alias("gap_days"))


def contract_occupancy_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Equipment registers occupied by two different customers over overlapping dates.

    A self-join on (equipment, register) pairs only the occupants of one
    register with each other, so its size is bounded by occupants per register.
    """
    c = (Tables(spark, root).contracts
         .where(F.col("utilitiesmoveindate").isNotNull() & F.col("utilitiesmoveoutdate").isNotNull())
         .select("equipmentnumber", "register", "businesspartnernumber", "utilitiesmoveindate",
                 "utilitiesmoveoutdate").distinct())
    a = c.alias("a")
    b = c.alias("b")
    cond = ((F.col("a.equipmentnumber") == F.col("b.equipmentnumber"))
            & (F.col("a.register") == F.col("b.register"))
            & (F.col("a.businesspartnernumber") < F.col("b.businesspartnernumber"))
            & (F.col("a.utilitiesmoveindate") <= F.col("b.utilitiesmoveoutdate"))
            & (F.col("b.utilitiesmoveindate") <= F.col("a.utilitiesmoveoutdate")))
    return a.join(b, cond).select(
        F.col("a.equipmentnumber").alias("equipmentnumber"), F.col("a.register").alias("register"),
        F.col("a.businesspartnernumber").alias("partner_a"),
        F.col("b.businesspartnernumber").alias("partner_b"),
        F.greatest("a.utilitiesmoveindate", "b.utilitiesmoveindate").alias("overlap_start"),
        F.least("a.utilitiesmoveoutdate", "b.utilitiesmoveoutdate").alias("overlap_end")).distinct()
