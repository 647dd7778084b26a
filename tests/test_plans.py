"""Physical plans: filters reach the scan, no Cartesian products, no Python in the load path."""

import re

from waterline.operators import readings
from waterline.plans import billing, enrichment, loads


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_load_plan(spark, sf001):
    text = plan_text(loads.hourly_feed_a(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert "GreaterThanOrEqual(reading_datetime,2023-01-31T23:00)" in text


def test_leak_plan_prunes_columns(spark, sf001):
    text = plan_text(billing.leak_alerts(spark, sf001))
    assert "CartesianProduct" not in text
    assert "battery_voltage" not in text and "ingest_watermark" not in text


def test_leak_scan_reads_one_day(spark, sf001):
    text = plan_text(billing.leak_alerts(spark, sf001))
    assert text.count("GreaterThanOrEqual(reading_datetime,2024-02-28T23:00)") >= 2


def test_building_a_job_starts_no_spark_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "no action yet")
    billing.high_usage_alerts(spark, sf001)
    assert not tracker.getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("other", "")


def test_readings_are_not_sorted_for_enrichment(spark, sf001):
    assert "ShuffledHashJoin [functionallocation" in plan_text(loads.hourly_feed_a(spark, sf001))
    assert "ShuffledHashJoin [utilities_premise" in plan_text(loads.hourly_feed_b(spark, sf001))


def test_positions_are_found_in_more_partitions(spark, sf001, monkeypatch):
    monkeypatch.setattr(readings, "TASK_BYTES", 5000)
    assert loads.ordered_reads(spark, sf001).rdd.getNumPartitions() > 20


def test_places_and_days_are_spread_over_more_partitions(spark, sf001, monkeypatch):
    monkeypatch.setattr(readings, "TASK_BYTES", 5000)
    text = plan_text(enrichment.enrich_as_of_reading(spark, sf001))
    counts = [int(n) for n in re.findall(r"hashpartitioning\((?:functionallocation|utilities_premise)#\d+, _day#\d+, (\d+)\), REPARTITION_BY_NUM", text)]
    assert len(counts) == 2 and max(counts) > 8
