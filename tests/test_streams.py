"""Stored reads that follow a stream: late, repeated and earlier readings against the batch load."""

import datetime as dt
import threading
from types import SimpleNamespace

import pytest

from tests.helpers import dec, multiset, ts
from waterline.operators import loads as ld
from waterline.session import work_path
from waterline.streaming.alerts import AlertStream
from waterline.streaming.daily import DailyStream
from waterline.streaming.hourly import HourlyStream

RAW = ("meter_id string, transponder_id string, transponder_port string, customer_id long, reading_value decimal(18,3), unit_of_measure string,"
       "reading_datetime timestamp_ntz, timezone string, battery_voltage string, ingest_watermark string")
DIMENSION = ("functionallocation string, equipmentnumber string, installation long, register string, logicalregisternumber string, businesspartnernumber string,"
             "contractaccount long, utilitiescontract long, regionalstructuregrouping string")
END = dt.date(2024, 3, 1)


def raw(spark, *readings):
    return spark.createDataFrame([(m, None, "1", 7, dec(v), "CF", ts(t), "UTC", None, None) for m, t, v in readings], RAW)


@pytest.fixture
def dimension(spark):
    return spark.createDataFrame([("7", "e", 1, "1", "1", "p", 2, 3, "d")], DIMENSION)


def test_a_day_keeps_only_its_last_readings_as_state(spark, dimension):
    job = DailyStream(spark, work_path(spark, "daily-test"), "A", ld.feed_a_readings, dimension, END, -60)
    first = raw(spark, *[("m", f"2024-02-0{d} {h}:00", f"{d}{h}") for d in (1, 2, 3) for h in (21, 22)])
    assert job.process(first) == 3 and job.state.read().count() == 3
    rows = lambda: {(r.reading_datetime, r.consumption) for r in job.table.read().collect()}
    assert rows() == {(ts("2024-02-02 22:00"), dec("100")), (ts("2024-02-03 22:00"), dec("100"))}
    assert job.process(first) == job.process(raw(spark, ("m", "2024-02-02 20:00", "1"))) == 0
    job.process(raw(spark, ("m", "2024-02-02 23:00", "230")))  # its day and the next one no longer end a day after the last
    assert rows() == set()
    job.process(raw(spark, ("m", "2024-02-03 23:00", "330"), ("m", "2024-02-01 23:00", "125")))
    assert rows() == {(ts("2024-02-02 23:00"), dec("105")), (ts("2024-02-03 23:00"), dec("100"))} and job.state.read().count() == 3


def test_late_and_repeated_readings_replace_hourly_rows_and_no_state_is_rewritten(spark, dimension):
    job = HourlyStream(spark, work_path(spark, "hourly-test"), "A", ld.feed_a_readings, dimension)
    first = raw(spark, ("m", "2024-02-01 22:00", "10"), ("m", "2024-02-02 00:00", "30"), ("m", "2024-02-02 01:00", "35"))
    late = raw(spark, ("m", "2024-02-01 23:00", "12"), ("m", "2024-02-02 00:30", "31"))
    job.process(first)
    stored = {r.path for r in job.state.manifest().collect()}
    for batch in (late, first, late):
        job.process(batch)
    assert stored < {r.path for r in job.state.manifest().collect()}
    got = [(r.reading_datetime, r.consumption) for r in job.table.read().collect()]
    assert multiset(got) == multiset([(ts("2024-02-01 23:00"), dec("2")), (ts("2024-02-02 00:00"), dec("18"))])


def test_alert_tables_are_updated_side_by_side(spark):
    both = threading.Barrier(2, timeout=60)
    table = SimpleNamespace(normalize=lambda rows: rows, add=lambda batch, epoch: both.wait())
    job = object.__new__(AlertStream)
    job.out, job.hourly, job.daily, job.emitters = work_path(spark, "side-by-side"), {"A": table}, {"A": table}, {}
    spark.range(1).write.parquet(f"{job.out}/rows")
    job.start("A", spark.readStream.schema("id long").parquet(f"{job.out}/rows")).awaitTermination()
