"""Hourly estimates: gaps, wraps and off-hour readings by hand, and hours that add up to the differences."""

import random

from pyspark.sql import functions as F

from tests.helpers import dec, ts
from waterline.operators import readings as rd

SCHEMA = "meter_id string, reading_datetime timestamp_ntz, reading_value decimal(18,3)"


def hours(spark, rows):
    df = spark.createDataFrame([(m, ts(f"2024-01-{t}"), dec(v)) for m, t, v in rows], SCHEMA)
    return {(r.meter_id, f"{r.hour_start:%d %H}"): (round(r.consumption, 6), r.estimated) for r in rd.estimated_hours(df, ["meter_id"]).collect()}


def test_gaps_are_bridged_and_off_hour_readings_split(spark):
    got = hours(spark, [("m", "01 22:00", "10"), ("m", "01 23:00", "14"), ("m", "02 01:00", "20"), ("m", "02 01:30", "21"), ("m", "02 02:00", "25"),
                        ("m", "02 02:00", "24"), ("m", "02 02:45", "28"), ("m", "05 02:45", "28"), ("m", "08 02:46", "99")])
    first = {k: v for k, v in got.items() if k[1] < "02 03"}
    assert first == {("m", "01 22"): (4, False), ("m", "01 23"): (3, True), ("m", "02 00"): (3, True),
                     ("m", "02 01"): (5, False), ("m", "02 02"): (3, True)}
    assert len(got) == 4 + 73  # 72 hours are bridged, a minute more is not
    assert all(v == (0, True) for k, v in got.items() if k[1] >= "02 03")


def test_wraps_add_a_turn_and_reversals_stay_negative(spark):
    got = hours(spark, [("w", "01 00:00", "999990"), ("w", "01 01:00", "5"), ("r", "01 00:00", "500"), ("r", "01 01:00", "480")])
    assert got == {("w", "01 00"): (15, False), ("r", "01 00"): (-20, False)}


def test_hours_add_up_to_the_differences_whatever_the_order(spark):
    rng, rows, want = random.Random(4), [], {}
    for m in "abc":
        minute, value, start = 0, 100, 100
        rows.append((m, minute, value))
        for _ in range(200):
            minute, value = minute + rng.choice([60, 60, 60, 7, 500, 4320]), value + rng.randint(0, 50)
            rows += [(m, minute, value)] * rng.choice([1, 1, 2])
        want[m] = value - start
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "meter_id string, n int, v int").select(
        "meter_id", (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("n"))).alias("reading_datetime"), F.col("v").cast("decimal(18,3)").alias("reading_value"))
    got = {r.meter_id: round(r.s, 6) for r in rd.estimated_hours(df, ["meter_id"]).groupBy("meter_id").agg(F.sum("consumption").alias("s")).collect()}
    assert got == want
