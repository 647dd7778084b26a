"""Alert payloads, delivery to the alert service, and audit rows.

Delivery is the only step with side effects. It runs with ``mapInPandas``:
each task opens one client and posts its partition's payloads one by one.
Every attempt yields a response row, including failures, so one bad request
never stops the others. Because a lost executor makes Spark retry a task,
a payload may be posted more than once; each request carries an idempotency
key built from the alert type, account, meter and run date so the service can
drop repeats. The responses are written once to the audit table before
anything else reads them.
"""

from __future__ import annotations

import hashlib
import socket
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline.functions.exprs import iso_utc_text, last_path_segment, ts_literal

PAYLOAD_FIELDS = ["businessPartnerNumber", "contractAccountNumber", "alertDateTime"]

RESPONSE_FIELDS = [
    T.StructField("source_hostname", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
]


def payload_column(partner, account, alert_time_text) -> F.Column:
    """The three-field JSON payload; a field is omitted when its value is NULL."""
    return F.to_json(F.struct(
        F.col(partner).alias("businessPartnerNumber") if isinstance(partner, str) else partner.alias(
            "businessPartnerNumber"),
        F.col(account).alias("contractAccountNumber") if isinstance(account, str) else account.alias(
            "contractAccountNumber"),
        alert_time_text.alias("alertDateTime")))


def alert_payloads(leaks: DataFrame, high_usage: DataFrame, as_of) -> DataFrame:
    """One payload row per alert row, leaks first, so repeated alert rows give repeated payloads."""
    when = iso_utc_text(ts_literal(as_of))
    leak_rows = leaks.select(F.lit("leak").alias("alert_type"), "businesspartnernumber",
                             "contractaccount", F.lit(None).cast("string").alias("equipmentnumber"))
    high_rows = high_usage.select(F.lit("high_usage").alias("alert_type"), "businesspartnernumber",
                                  "contractaccount", "equipmentnumber")
    return leak_rows.unionByName(high_rows).withColumn(
        "payload", payload_column("businesspartnernumber", "contractaccount", when))


def idempotency_key(alert_type, as_of_text: str, columns: list[str]) -> F.Column:
    """A stable key per alert and run date; ``columns`` tells whether the alerts have a usage limit."""
    limit = F.col("high_usage_limit").cast("decimal(18,2)").cast("string") if "high_usage_limit" in columns else F.lit(None)
    return F.sha2(F.concat_ws("|", alert_type, F.coalesce(F.col("businesspartnernumber"), F.lit("")),
                              F.coalesce(F.col("contractaccount"), F.lit("")),
                              F.coalesce(F.col("equipmentnumber"), F.lit("")), F.coalesce(limit, F.lit("")), F.lit(as_of_text)), 256)


@dataclass
class Response:
    status: int | None
    reason: str | None
    body: str | None


class HttpTransport:
    """Posts JSON with the standard library; certificate checks stay on."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, url: str, payload: str, headers: dict[str, str]) -> Response:
        request = urllib.request.Request(url, data=payload.encode("utf-8"), method="POST",
                                         headers={"Content-Type": "application/json", **headers})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return Response(resp.status, resp.reason, resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            return Response(err.code, err.reason, err.read().decode("utf-8", "replace"))


class AcceptingTransport:
    """A stand-in alert service that accepts every request."""

    def __init__(self, status: int = 200, reason: str = "OK", body: str = '{"status":"ACCEPTED"}'):
        self.status, self.reason, self.body = status, reason, body

    def __call__(self, url: str, payload: str, headers: dict[str, str]) -> Response:
        return Response(self.status, self.reason, self.body)


def _poster(url: str, transport: Callable, headers: dict[str, str]):
    host = socket.gethostname()

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for payload, key in zip(batch["payload"], batch["idempotency_key"]):
                sent = pd.Timestamp.now(tz="UTC").tz_localize(None)
                try:
                    r = transport(url, payload, {**headers, "Idempotency-Key": key})
                    out.append((host, r.status, r.reason, r.body, f"(POST {url}) {r.status}", sent))
                except Exception as err:  # every failed attempt still yields a row
                    out.append((host, None, None, None, f"{type(err).__name__}: {err}", sent))
            responses = pd.DataFrame(out, columns=[f.name for f in RESPONSE_FIELDS], index=batch.index)
            responses["status"] = responses["status"].astype("Int32")
            yield pd.concat([batch, responses], axis=1)
    return post


def deliver(payloads: DataFrame, url: str, transport: Callable | None = None,
            headers: dict[str, str] | None = None, max_parallel: int = 8,
            as_of_text: str = "") -> DataFrame:
    """POST each payload; one row per attempt with the alert's columns and the response.

    ``max_parallel`` caps the number of tasks, hence of concurrent clients.
    The auth header goes in ``headers`` and never into the result.
    """
    transport = transport or HttpTransport()
    headers = dict(headers or {})
    requests = (payloads.withColumn("idempotency_key", idempotency_key(F.col("alert_type"), as_of_text, payloads.columns))
                .repartition(max_parallel))
    schema = T.StructType([*requests.schema.fields, *RESPONSE_FIELDS])
    return requests.mapInPandas(_poster(url, transport, headers), schema)


def audit_rows(delivered: DataFrame, url: str, with_measurements: bool) -> DataFrame:
    """Audit-table rows for delivery attempts; leak rows carry typed NULLs, never NaN or 0."""
    dec = "decimal(18,2)"
    if with_measurements:
        meas = [F.col("equipmentnumber"), F.col("last_read_time"),
                F.col("current_usage").cast(dec).alias("sum_consumption"),
                F.col("current_usage").cast(dec).alias("current_usage"),
                F.col("high_usage_limit").cast(dec).alias("high_usage_limit")]
    else:
        meas = [F.lit(None).cast("string").alias("equipmentnumber"),
                F.lit(None).cast("timestamp_ntz").alias("last_read_time"),
                F.lit(None).cast(dec).alias("sum_consumption"),
                F.lit(None).cast(dec).alias("current_usage"),
                F.lit(None).cast(dec).alias("high_usage_limit")]
    return delivered.select(
        "source_hostname",
        last_path_segment(F.lit(url)).alias("event_type"),
        F.col("body").alias("event_result"),
        F.col("summary").alias("event_result_info1"),
        F.col("reason").alias("event_extra_info1"),
        F.col("payload").alias("event_extra_info2"),
        F.lit(url).alias("event_extra_info3"),
        "businesspartnernumber", "contractaccount", *meas,
        F.col("sent_at").alias("created_at"))
