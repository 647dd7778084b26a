"""Register differences, deduplication, windows and purges on hand-built readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import dec, ts
from waterline.operators import loads as ld
from waterline.operators import readings as rd
from waterline.session import work_path

SCHEMA = "meter_id string, reading_datetime timestamp_ntz, reading_value decimal(18,3)"


def deltas(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = rd.conform_reads(rd.add_delta(rd.with_previous_reading(df, ["meter_id"])))
    return sorted((r.reading_datetime, r.consumption, r.read_interval) for r in out.collect())


def test_delta_and_first_row(spark):
    got = deltas(spark, [("m", ts("2024-01-01 00:00"), dec("100")), ("m", ts("2024-01-01 01:00"), dec("106.5")),
                         ("m", ts("2024-01-01 02:00"), dec("110"))])
    assert got == [(ts("2024-01-01 00:00"), dec("0.00"), 0), (ts("2024-01-01 01:00"), dec("6.50"), 3600),
                   (ts("2024-01-01 02:00"), dec("3.50"), 3600)]


def test_delta_crosses_midnight_and_gaps(spark):
    got = deltas(spark, [("m", ts("2024-01-01 23:00"), dec("10")), ("m", ts("2024-01-02 00:00"), dec("12")),
                         ("m", ts("2024-01-02 02:00"), dec("15")), ("m", ts("2024-01-05 00:00"), dec("20"))])
    assert got[1] == (ts("2024-01-02 00:00"), dec("2.00"), 3600)
    assert got[2] == (ts("2024-01-02 02:00"), dec("3.00"), 7200)
    assert got[3] == (ts("2024-01-05 00:00"), dec("5.00"), 3 * 86400 - 7200)


def test_rollover_is_kept_negative(spark):
    got = deltas(spark, [("m", ts("2024-01-01 00:00"), dec("9990")), ("m", ts("2024-01-01 01:00"), dec("5"))])
    assert got[1] == (ts("2024-01-01 01:00"), dec("-9985.00"), 3600)


def test_duplicates_count_once_and_ties_order_by_value(spark):
    rows = [("m", ts("2024-01-01 00:00"), dec("1")), ("m", ts("2024-01-01 01:00"), dec("3")),
            ("m", ts("2024-01-01 01:00"), dec("3")), ("m", ts("2024-01-01 01:00"), dec("2")),
            ("m", ts("2024-01-01 02:00"), None), ("m", ts("2024-01-01 03:00"), dec("9"))]
    got = deltas(spark, rows)
    assert len(got) == 5
    assert (ts("2024-01-01 01:00"), dec("1.00"), 3600) in got
    assert (ts("2024-01-01 01:00"), dec("1.00"), 0) in got
    # a NULL value is stored as 0 and breaks the next difference
    assert (ts("2024-01-01 02:00"), dec("0.00"), 3600) in got
    assert (ts("2024-01-01 03:00"), dec("0.00"), 3600) in got


def test_half_up_rounding(spark):
    got = deltas(spark, [("m", ts("2024-01-01 00:00"), dec("1.000")), ("m", ts("2024-01-01 01:00"), dec("1.005")),
                         ("m", ts("2024-01-01 02:00"), dec("0.000"))])
    assert got[1][1] == dec("0.01") and got[2][1] == dec("-1.01")


def test_partitioning_does_not_change_the_result(spark):
    rows = [("m%d" % (i % 3), dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), dec(str(i * 1.5)))
            for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = rd.add_delta(rd.with_previous_reading(df.repartition(7), ["meter_id"])).collect()
    b = rd.add_delta(rd.with_previous_reading(df.coalesce(1), ["meter_id"])).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_sum_of_deltas_equals_last_minus_first(spark):
    rows = [("m", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), dec(str(100 + i * i))) for i in range(80)]
    df = spark.createDataFrame(rows, SCHEMA)
    total = rd.add_delta(rd.with_previous_reading(df, ["meter_id"])).agg(F.sum("consumption")).first()[0]
    assert total == dec(str(79 * 79))


def test_daily_last_reading_and_day_over_day(spark):
    rows = [("m", ts("2024-01-01 10:00"), dec("50"), "A"), ("m", ts("2024-01-01 23:00"), dec("100"), "A"),
            ("m", ts("2024-01-02 23:00"), dec("340"), "A"), ("m", ts("2024-01-03 22:00"), dec("500"), "A")]
    df = spark.createDataFrame(rows, SCHEMA + ", functionallocation string").withColumn(
        "unit_of_measure", F.lit("GAL")).withColumn("timezone", F.lit("EST"))
    out = ld.daily_deltas(df, dt.date(2024, 1, 4), -10, ld.FEED_A_TIES)
    got = sorted((r.reading_datetime, r.consumption, r.read_interval) for r in out.collect())
    assert got == [(ts("2024-01-01 23:00"), None, None), (ts("2024-01-02 23:00"), dec("240.00"), 86400),
                   (ts("2024-01-03 22:00"), dec("160.00"), 82800)]


def test_windows_and_purges(spark):
    rows = [("m", ts("2022-12-31 23:59:59"), dec("1")), ("m", ts("2023-02-01 00:00"), dec("1")),
            ("m", ts("2024-02-13 00:00"), dec("1")), ("m", ts("2024-02-15 00:00"), dec("1")),
            ("m", ts("2024-02-15 00:00:01"), dec("1"))]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = rd.retention_purge(df, dt.datetime(2024, 3, 1)).collect()
    assert min(r.reading_datetime for r in kept) == ts("2023-02-01 00:00")
    win = rd.date_window(df, dt.date(2024, 2, 15), -2).collect()
    assert sorted(r.reading_datetime for r in win) == [ts("2024-02-13 00:00"), ts("2024-02-15 00:00")]
    assert rd.incremental_scan(df, ts("2024-02-15 00:00")).count() == 1


def test_larger_tables_are_shuffled_into_more_partitions(spark, monkeypatch):
    path = work_path(spark, "readings-test")
    hour = F.make_dt_interval(hours=F.col("id").cast("int"))
    spark.range(5000).select(F.lit("m").alias("meter_id"), (F.lit(ts("2024-01-01 00:00")).cast("timestamp_ntz") + hour).alias("reading_datetime"),
                             F.col("id").cast("decimal(18,3)").alias("reading_value")).write.parquet(path)
    monkeypatch.setattr(rd, "TASK_BYTES", 500)
    found = rd.consumption_delta(spark.read.parquet(path))
    assert found.rdd.getNumPartitions() > 40 and found.where("consumption = 1").count() == 4999


@pytest.fixture
def hourly_file(spark):
    """A file of one meter's hourly readings, each one unit above the last."""
    path = work_path(spark, "hourly-readings-test")
    hour = F.make_dt_interval(hours=F.col("id").cast("int"))
    spark.range(5000).select(F.lit("m").alias("meter_id"), (F.lit(ts("2024-01-01 00:00")).cast("timestamp_ntz") + hour).alias("reading_datetime"),
                             F.col("id").cast("decimal(18,3)").alias("reading_value")).write.parquet(path)
    return path


def test_days_stay_spread_when_their_last_readings_are_joined(spark, hourly_file, monkeypatch):
    monkeypatch.setattr(rd, "TASK_BYTES", 500)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rd.consumption_delta(spark.read.parquet(hourly_file))
        assert found.rdd.getNumPartitions() > 40 and found.where("consumption = 1").count() == 4999
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_estimated_hours_are_summed_in_more_partitions(spark, hourly_file, monkeypatch):
    monkeypatch.setattr(rd, "TASK_BYTES", 500)
    found = rd.estimated_hours(spark.read.parquet(hourly_file), ["meter_id"])
    assert found.rdd.getNumPartitions() > 40 and found.where("consumption = 1 and not estimated").count() == 4999


def test_last_readings_are_found_in_more_partitions(spark, hourly_file, monkeypatch):
    monkeypatch.setattr(rd, "TASK_BYTES", 500)
    found = ld.daily_last_readings(spark.read.parquet(hourly_file), dt.date(2024, 1, 20), -10)
    assert found.rdd.getNumPartitions() > 20 and sorted(found.columns) == ["meter_id", "reading_datetime", "reading_value"]
    assert found.count() == 11
