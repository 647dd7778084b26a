"""Point-in-time enrichment: attach the device and customer valid on the run date.

Validity is judged on the run date (``today``), not on each reading's time, so
an old reading goes to today's occupant. Bounds are inclusive and a NULL bound
fails. The dimension tables are joined to each other first; the readings are
then joined once to the combined dimension, of which each task keeps its share in
memory, so that the readings, which are far more, needn't be sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import as_text, holds_on
from waterline.operators.readings import partitions

DEVICE_COLS = ["equipmentnumber", "installation", "register", "logicalregisternumber"]
CONTRACT_COLS = ["businesspartnernumber", "contractaccount", "utilitiescontract", "regionalstructuregrouping"]


def valid_devices(devices: DataFrame, today: dt.date) -> DataFrame:
    """Devices installed today, with whether the register itself is valid today."""
    register_valid = F.coalesce(
        holds_on("registervaliditystartdate", "registervalidityenddate", today), F.lit(False))
    return (devices.where(holds_on("devicevaliditystartdate", "devicevalidityenddate", today))
            .withColumn("register_valid", register_valid))


def valid_contracts(contracts: DataFrame, today: dt.date) -> DataFrame:
    """Contracts whose device range and occupancy range both hold today."""
    return (contracts
            .where(holds_on("devicevaliditystartdate", "devicevalidityenddate", today)
                   & holds_on("utilitiesmoveindate", "utilitiesmoveoutdate", today))
            .select("equipmentnumber", "register", "businesspartnernumber", "contractaccount",
                    "utilitiescontract", "regionalstructuregrouping", "devicelocation",
                    "utilitiesmoveindate", "utilitiesmoveoutdate"))


def location_dimension(locations: DataFrame, devices: DataFrame, contracts: DataFrame,
                       today: dt.date) -> DataFrame:
    """One row per known location x device valid there today x customer occupying it today.

    Repeated locations add nothing, and rows equal in their output columns are
    kept once, so readings joined to this dimension stay distinct.
    """
    locs = locations.select("functionallocation").distinct()
    devs = (valid_devices(devices, today)
            .select(F.col("devicelocation").alias("functionallocation"), *DEVICE_COLS))
    cons = valid_contracts(contracts, today).select("equipmentnumber", "register", *CONTRACT_COLS)
    return (locs.join(devs, "functionallocation")
            .join(cons, ["equipmentnumber", "register"])
            .select("functionallocation", *DEVICE_COLS, *CONTRACT_COLS)
            .distinct())


def premise_dimension(installations: DataFrame, devices: DataFrame, contracts: DataFrame,
                      today: dt.date, sewer_division: str = config.SEWER_DIVISION) -> DataFrame:
    """One row per premise x water installation x device and register valid today x occupant.

    Installations coded as sewer, or with no division, are left out. The
    location column comes from the contract.
    """
    inst = (installations.where(F.col("division") != F.lit(sewer_division))
            .select("utilitiespremise", "utilitiesinstallation").distinct())
    devs = (valid_devices(devices, today).where(F.col("register_valid"))
            .select(F.col("installation").alias("utilitiesinstallation"), *DEVICE_COLS))
    cons = (valid_contracts(contracts, today)
            .select("equipmentnumber", "register", F.col("devicelocation").alias("functionallocation"),
                    *CONTRACT_COLS))
    return (inst.join(devs, "utilitiesinstallation")
            .join(cons, ["equipmentnumber", "register"])
            .select(F.col("utilitiespremise").alias("utilities_premise"), "functionallocation",
                    *DEVICE_COLS, *CONTRACT_COLS)
            .distinct())


def _periods(rows: DataFrame, starts: list[str], ends: list[str], columns: list[str]) -> DataFrame:
    """The columns with the time, ``from_day`` to ``to_day``, in which all ranges hold; a NULL bound fails."""
    known = rows.dropna(subset=[*starts, *ends])
    return (known.select(*columns, F.greatest(*starts).alias("from_day"), F.least(*ends).alias("to_day"))
            .where("from_day <= to_day"))


def _occupancies(contracts: DataFrame) -> DataFrame:
    return contracts.select("equipmentnumber", "register", *CONTRACT_COLS, F.col("devicelocation").alias("contract_location"),
                            F.col("devicevaliditystartdate").alias("contract_start"), F.col("devicevalidityenddate").alias("contract_end"),
                            "utilitiesmoveindate", "utilitiesmoveoutdate")


def location_periods(locations: DataFrame, devices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every device and occupant that a known location has had, with the days on which both were valid."""
    devs = devices.withColumn("functionallocation", F.col("devicelocation"))
    rows = (locations.select("functionallocation").distinct().join(devs, "functionallocation")
            .join(_occupancies(contracts), ["equipmentnumber", "register"]))
    return _periods(rows, ["devicevaliditystartdate", "contract_start", "utilitiesmoveindate"],
                    ["devicevalidityenddate", "contract_end", "utilitiesmoveoutdate"],
                    ["functionallocation", *DEVICE_COLS, *CONTRACT_COLS])


def premise_periods(installations: DataFrame, devices: DataFrame, contracts: DataFrame,
                    sewer_division: str = config.SEWER_DIVISION) -> DataFrame:
    """Every device, register and occupant that a premise's water installations have had, with the days on which all were valid."""
    inst = (installations.where(F.col("division") != F.lit(sewer_division))
            .select(F.col("utilitiespremise").alias("utilities_premise"), F.col("utilitiesinstallation").alias("installation")).distinct())
    rows = inst.join(devices, "installation").join(_occupancies(contracts), ["equipmentnumber", "register"]) \
        .withColumn("functionallocation", F.col("contract_location"))
    return _periods(rows, ["devicevaliditystartdate", "registervaliditystartdate", "contract_start", "utilitiesmoveindate"],
                    ["devicevalidityenddate", "registervalidityenddate", "contract_end", "utilitiesmoveoutdate"],
                    ["utilities_premise", "functionallocation", *DEVICE_COLS, *CONTRACT_COLS])


def enrich_as_of_reading(readings: DataFrame, periods: DataFrame, place: str) -> DataFrame:
    """Distinct readings with the devices and occupants valid at their ``place`` on the day of the reading.

    What is valid is found once per place and day. Readings are then joined on both, so
    a place with many meters is spread over as many tasks as it has days.
    """
    dated = readings.withColumn("_day", F.to_date("reading_datetime"))
    valid = (dated.select(place, "_day").distinct().join(periods, place)
             .where(F.col("_day").between(F.col("from_day"), F.col("to_day"))).drop("from_day", "to_day").distinct())
    return dated.repartition(partitions(readings), place, "_day").distinct().join(valid, [place, "_day"]).drop("_day")


def enrich_by_location(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Readings keyed by ``functionallocation`` paired with every valid device and occupant there."""
    return readings.join(dimension.hint("shuffle_hash"), on="functionallocation")


def enrich_by_premise(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Readings keyed by ``utilities_premise`` paired through installation, device and contract."""
    return readings.join(dimension.hint("shuffle_hash"), on="utilities_premise")


def location_readings(feed_a: DataFrame) -> DataFrame:
    """Distinct feed A readings (meter, location, time, value) for the enrichment reports."""
    return (feed_a.select("meter_id", "customer_id", "reading_datetime", "reading_value").distinct()
            .withColumn("functionallocation", as_text("customer_id")))


def premise_readings(feed_b: DataFrame) -> DataFrame:
    """Distinct feed B readings (meter, premise, time, value) for the enrichment reports."""
    return (feed_b.select("meter_id", "account_id", "read_date_time", "reading").distinct()
            .withColumn("utilities_premise", as_text("account_id")))


def enrich_readings_by_location(feed_a: DataFrame, locations: DataFrame, devices: DataFrame,
                                contracts: DataFrame, today: dt.date) -> DataFrame:
    """Feed A readings with the devices at their location and today's occupants."""
    dim = location_dimension(locations, devices, contracts, today)
    rows = enrich_by_location(location_readings(feed_a), dim)
    return rows.select("meter_id", "functionallocation", "reading_datetime", "reading_value",
                       *DEVICE_COLS, *CONTRACT_COLS)


def enrich_readings_by_premise(feed_b: DataFrame, installations: DataFrame, devices: DataFrame,
                               contracts: DataFrame, today: dt.date) -> DataFrame:
    """Feed B readings with their water installation, valid device and register, and occupant."""
    dim = premise_dimension(installations, devices, contracts, today)
    rows = enrich_by_premise(premise_readings(feed_b), dim)
    return rows.select("meter_id", "utilities_premise", "functionallocation",
                       F.col("read_date_time").alias("reading_datetime"),
                       F.col("reading").alias("reading_value"), *DEVICE_COLS, *CONTRACT_COLS)


def unmatched_location_readings(feed_a: DataFrame, locations: DataFrame, devices: DataFrame,
                                contracts: DataFrame, today: dt.date) -> DataFrame:
    """Feed A readings that enrichment drops, with the first reason each fails.

    The reasons are decided per location, so the readings are only joined to
    small per-location flags (one row per location), never to device rows.
    """
    readings = location_readings(feed_a).where(F.col("reading_datetime").isNotNull())
    locs = locations.select("functionallocation").distinct()
    with_device = (valid_devices(devices, today)
                   .select(F.col("devicelocation").alias("functionallocation")).distinct()
                   .withColumn("_has_device", F.lit(True)))
    matched = (location_dimension(locations, devices, contracts, today)
               .select("functionallocation").distinct().withColumn("_enriched", F.lit(True)))
    flags = (locs.withColumn("_known", F.lit(True))
             .join(with_device, "functionallocation", "left")
             .join(matched, "functionallocation", "left"))
    rows = readings.join(flags, on="functionallocation", how="left")
    reason = (F.when(F.col("_known").isNull(), F.lit("no_location"))
              .when(F.col("_has_device").isNull(), F.lit("no_valid_device"))
              .otherwise(F.lit("no_valid_contract")))
    return (rows.where(F.col("_enriched").isNull())
            .select("meter_id", "customer_id", "reading_datetime", "reading_value",
                    reason.alias("reason")))


def unmatched_premise_readings(feed_b: DataFrame, installations: DataFrame, devices: DataFrame,
                               contracts: DataFrame, today: dt.date,
                               sewer_division: str = config.SEWER_DIVISION) -> DataFrame:
    """Feed B readings that premise enrichment drops, with the first reason each fails."""
    readings = premise_readings(feed_b).where(F.col("read_date_time").isNotNull())
    inst = installations.select("utilitiespremise", "utilitiesinstallation", "division").distinct()
    known = inst.select(F.col("utilitiespremise").alias("utilities_premise")).distinct() \
        .withColumn("_known", F.lit(True))
    water = inst.where(F.col("division") != F.lit(sewer_division))
    has_water = water.select(F.col("utilitiespremise").alias("utilities_premise")).distinct() \
        .withColumn("_water", F.lit(True))
    devs = (valid_devices(devices, today).where(F.col("register_valid"))
            .select(F.col("installation").alias("utilitiesinstallation")).distinct())
    has_device = (water.join(devs, "utilitiesinstallation")
                  .select(F.col("utilitiespremise").alias("utilities_premise")).distinct()
                  .withColumn("_has_device", F.lit(True)))
    matched = (premise_dimension(installations, devices, contracts, today, sewer_division)
               .select("utilities_premise").distinct().withColumn("_enriched", F.lit(True)))
    flags = (known.join(has_water, "utilities_premise", "left")
             .join(has_device, "utilities_premise", "left")
             .join(matched, "utilities_premise", "left"))
    rows = readings.join(flags, on="utilities_premise", how="left")
    reason = (F.when(F.col("_known").isNull(), F.lit("no_premise"))
              .when(F.col("_water").isNull(), F.lit("sewer_only"))
              .when(F.col("_has_device").isNull(), F.lit("no_valid_device"))
              .otherwise(F.lit("no_valid_contract")))
    return (rows.where(F.col("_enriched").isNull())
            .select("meter_id", "account_id", "read_date_time", "reading", reason.alias("reason")))
