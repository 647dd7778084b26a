"""Sketch answers against exact answers on skewed made-up data."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import duck_rows
from waterline.plans import reports


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    values = [1] * 30000 + [2] * 1500 + [3] * 800 + [4] * 300 + [rng.randrange(100, 20000) for _ in range(67400)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "customer_id bigint").repartition(40)
    n = len(values)
    got = {r.customer_id: r.est_rows for r in reports.heavy_hitters(df, "customer_id", 0.01).collect()}
    exact = {1: 30000, 2: 1500, 3: 800, 4: 300}
    assert {1, 2} <= set(got)
    assert all(exact.get(c, 0) >= 0.005 * n or c not in got for c in got)
    for c, est in got.items():
        assert abs(est - exact.get(c, 0)) <= 0.001 * n


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20011).cast("string").alias("m"))
    est = df.agg(F.approx_count_distinct("m", 0.01)).first()[0]
    assert abs(est - 20011) <= 0.05 * 20011


def test_rolling_meters_are_within_5_percent_and_repeats_change_nothing(spark, sf001):
    sketches = reports.daily_meter_sketches(spark, sf001)
    _, exact = duck_rows("""
        WITH r AS (SELECT DISTINCT 'A' AS feed, reading_datetime::DATE AS d, meter_id FROM feed_a WHERE d IS NOT NULL
                   UNION ALL SELECT DISTINCT 'B', read_date_time::DATE, meter_id FROM feed_b WHERE read_date_time IS NOT NULL)
        SELECT e.feed, e.d, count(DISTINCT r.meter_id) FROM (SELECT DISTINCT feed, d FROM r) e
        JOIN r ON r.feed = e.feed AND r.d BETWEEN e.d - 29 AND e.d GROUP BY ALL""", sf001)
    got = {(r.feed, r.end_date): r.meters for r in reports.rolling_reporting_meters(spark, sf001).collect()}
    assert set(got) == {(f, d) for f, d, _ in exact} and all(abs(got[f, d] - n) <= 0.05 * n for f, d, n in exact)
    again = reports.meters_in_window(sketches.unionByName(sketches))
    assert {(r.feed, r.end_date): r.meters for r in again.collect()} == got


def test_many_meters_in_overlapping_days(spark):
    days = spark.range(200_000).selectExpr("'A' AS feed", "date_add(DATE'2024-01-01', CAST(id % 40 AS INT)) AS day", "CAST(id DIV 4 AS STRING) AS meter_id")
    got = reports.meters_in_window(days.groupBy("feed", "day").agg(F.hll_sketch_agg("meter_id", 14).alias("meters"))).collect()
    first = dt.date(2024, 1, 1)
    for r in got:
        seen = len({k // 4 for k in range(40) if 0 <= (r.end_date - first).days - k < 30}) * 5000
        assert abs(r.meters - seen) <= 0.05 * seen
