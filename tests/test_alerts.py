"""Payload format, delivery with failures, audit rows and reading payloads back."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import dec, ts
from waterline.functions.exprs import arrival_time, iso_instant_to_utc
from waterline.operators import delivery
from waterline.plans.alerts import deliver_and_audit
from waterline.schemas import AUDIT_SCHEMA
from waterline.session import work_path
from waterline.streaming.alerts import AlertEmitter
from waterline.tables.snapshot import SnapshotTable


def test_payload_text(spark):
    leaks = spark.createDataFrame([("BP1", "2000001"), (None, "2")], "businesspartnernumber string, contractaccount string")
    high = spark.createDataFrame([], "businesspartnernumber string, contractaccount string, equipmentnumber string")
    rows = delivery.alert_payloads(leaks, high, dt.datetime(2024, 1, 31, 1, 2, 3, 900000)).collect()
    texts = sorted(r.payload for r in rows)
    assert texts == ['{"businessPartnerNumber":"BP1","contractAccountNumber":"2000001",'
                     '"alertDateTime":"2024-01-31T01:02:03Z"}',
                     '{"contractAccountNumber":"2","alertDateTime":"2024-01-31T01:02:03Z"}']


class FlakyTransport:
    """A made-up alert service: accepts, rejects, then fails at the transport level."""

    def __call__(self, url, payload, headers):
        assert "Idempotency-Key" in headers and headers["Authorization"] == "token-for-test"
        if '"A1"' in payload:
            return delivery.Response(200, "OK", '{"status":"ACCEPTED"}')
        if '"A2"' in payload:
            return delivery.Response(500, "Server Error", "oops")
        raise ConnectionError("connection refused")


def test_every_attempt_is_audited(spark):
    alerts = spark.createDataFrame(
        [("BP", a, "12", ts("2024-01-10 00:00"), dec("5000.00"), dec("4000.00")) for a in ("A1", "A2", "A3")],
        "businesspartnernumber string, contractaccount string, equipmentnumber string, "
        "last_read_time timestamp_ntz, current_usage decimal(18,2), high_usage_limit decimal(18,2)")
    audit = SnapshotTable(spark, work_path(spark, "audit-test"), AUDIT_SCHEMA, partitioned=False)
    url = "https://alerts.example.invalid/api/v2/notify/highUsageAlert"
    rows = deliver_and_audit(alerts, "high_usage", url, audit, dt.datetime(2024, 1, 31), FlakyTransport(),
                             {"Authorization": "token-for-test"}, max_parallel=2).collect()
    by_account = {r.contractaccount: r for r in rows}
    assert set(by_account) == {"A1", "A2", "A3"}
    assert by_account["A1"].event_result_info1 == f"(POST {url}) 200"
    assert by_account["A2"].event_extra_info1 == "Server Error"
    assert by_account["A3"].event_result is None and "ConnectionError" in by_account["A3"].event_result_info1
    assert all(r.event_type == "highUsageAlert" and r.sum_consumption == dec("5000.00") for r in rows)
    assert not any("token-for-test" in str(v) for r in rows for v in r)
    assert audit.read().count() == 3


def test_iso_offsets_become_utc(spark):
    df = spark.createDataFrame([("2024-02-03T06:00:12-05:00",), ("2024-02-03T11:00:12Z",), ("bad",), (None,)], "t string")
    got = [r[0] for r in df.select(iso_instant_to_utc(F.col("t"))).collect()]
    assert got == [ts("2024-02-03 11:00:12"), ts("2024-02-03 11:00:12"), None, None]


def test_impossible_dates_become_null(spark):
    df = spark.createDataFrame([("2024-02-30 10:00:00",), ("2024-02-29T10:00:00.5Z",)], "t string")
    assert [r[0] for r in df.select(arrival_time("t")).collect()] == [None, ts("2024-02-29 10:00:00.500000")]
    assert df.select(iso_instant_to_utc(F.concat(F.substring("t", 1, 19), F.lit("Z")))).first()[0] is None


class RefusingTransport(delivery.AcceptingTransport):
    """A made-up alert service that refuses account A2."""

    def __call__(self, url, payload, headers):
        return delivery.Response(503, "Busy", "") if '"A2"' in payload else super().__call__(url, payload, headers)


def test_refused_alerts_are_sent_again(spark):
    alerts = spark.createDataFrame([("BP", "A1"), ("BP", "A2")], "businesspartnernumber string, contractaccount string")
    out, url = work_path(spark, "emitter-test"), "https://alerts.example.invalid/leakAlert"
    assert AlertEmitter(spark, out, "leak", url, RefusingTransport()).emit(alerts) == 2
    assert AlertEmitter(spark, out, "leak", url, delivery.AcceptingTransport()).emit(alerts) == 1
    assert AlertEmitter(spark, out, "leak", url, delivery.AcceptingTransport()).emit(alerts) == 0
