"""Alert jobs: payloads, delivery with an audit trail, and reports over the audit log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import as_text, iso_instant_to_utc, iso_utc_text, ts_literal
from waterline.operators import delivery, detect
from waterline.plans import billing, loads
from waterline.schemas import AUDIT_SCHEMA
from waterline.session import work_path
from waterline.sources.tables import Tables
from waterline.tables.snapshot import SnapshotTable

AS_OF = config.DEFAULT_AS_OF
# Sent to the stand-in service, which checks nothing.
STAND_IN_HEADERS = {"Authorization": "Bearer stand-in"}
LEAK_URL = "https://alerts.example.invalid/api/v2/notify/leakAlert"
HIGH_USAGE_URL = "https://alerts.example.invalid/api/v2/notify/highUsageAlert"


def _as_of_text(as_of) -> str:
    return config.as_timestamp(as_of).strftime("%Y-%m-%dT%H:%M:%SZ")


def alert_payloads(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One JSON payload per leak or high-usage alert row."""
    return delivery.alert_payloads(billing.leak_alerts(spark, root, as_of),
                                   billing.high_usage_alerts(spark, root, as_of), as_of)


def deliver_and_audit(alerts: DataFrame, alert_type: str, url: str, audit: SnapshotTable,
                      as_of=AS_OF, transport: Callable | None = None,
                      headers: dict[str, str] | None = None, max_parallel: int = 8) -> DataFrame:
    """Deliver alerts of one type, append one audit row per attempt, and return those rows.

    The responses are written to the audit table exactly once, by the commit;
    the returned rows are read back from what was written, so nothing
    downstream can trigger a second round of requests.
    """
    when = iso_utc_text(ts_literal(as_of))
    payloads = alerts.withColumn("alert_type", F.lit(alert_type)).withColumn(
        "payload", delivery.payload_column("businesspartnernumber", "contractaccount", when))
    if "equipmentnumber" not in alerts.columns:
        payloads = payloads.withColumn("equipmentnumber", F.lit(None).cast("string"))
    delivered = delivery.deliver(payloads, url, transport, headers, max_parallel, _as_of_text(as_of))
    rows = delivery.audit_rows(delivered, url, with_measurements=alert_type == "high_usage")
    result = audit.commit(rows)
    return audit.read_staged(result)


def _audit_table(spark: SparkSession) -> SnapshotTable:
    return SnapshotTable(spark, work_path(spark, "alerts_audit"), AUDIT_SCHEMA, partitioned=False)


def deliver_alerts(spark: SparkSession, root: str, as_of=AS_OF, transport: Callable | None = None,
                   headers: dict[str, str] | None = None) -> DataFrame:
    """Deliver every alert (leaks, then high usage) and return the audit rows of all attempts.

    Without a transport the stand-in service that accepts every request is used.
    """
    if transport is None:
        transport, headers = delivery.AcceptingTransport(), headers or STAND_IN_HEADERS
    audit = _audit_table(spark)
    leaks = deliver_and_audit(billing.leak_alerts(spark, root, as_of), "leak", LEAK_URL, audit,
                              as_of, transport, headers)
    high = deliver_and_audit(billing.high_usage_alerts(spark, root, as_of), "high_usage",
                             HIGH_USAGE_URL, audit, as_of, transport, headers)
    return leaks.unionByName(high)


def audit_high_usage(spark: SparkSession, root: str, as_of=AS_OF,
                     transport: Callable | None = None) -> DataFrame:
    """Deliver high-usage alerts through the stand-in service and return their audit rows."""
    return deliver_and_audit(billing.high_usage_alerts(spark, root, as_of), "high_usage",
                             HIGH_USAGE_URL, _audit_table(spark), as_of,
                             transport or delivery.AcceptingTransport())


def audit_leak(spark: SparkSession, root: str, as_of=AS_OF,
               transport: Callable | None = None) -> DataFrame:
    """Deliver leak alerts through the stand-in service and return their audit rows."""
    return deliver_and_audit(billing.leak_alerts(spark, root, as_of), "leak", LEAK_URL,
                             _audit_table(spark), as_of, transport or delivery.AcceptingTransport())


PAYLOAD_SCHEMA = "businessPartnerNumber string, contractAccountNumber string, alertDateTime string"


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads stored in the audit log read back: partner, account, alert instant, agreement."""
    audit = Tables(spark, root).alerts_audit
    parsed = F.from_json("event_extra_info2", PAYLOAD_SCHEMA)
    rows = audit.select("created_at", "event_type", "businesspartnernumber", "contractaccount",
                        parsed.alias("_p"))
    partner = F.col("_p.businessPartnerNumber")
    account = F.col("_p.contractAccountNumber")
    ok = F.coalesce(partner.isNotNull() & account.isNotNull(), F.lit(False))
    return rows.select(
        "created_at", "event_type", partner.alias("payload_partner"), account.alias("payload_account"),
        iso_instant_to_utc(F.col("_p.alertDateTime")).alias("alert_time"),
        ok.alias("payload_ok"),
        (ok & F.coalesce((partner == F.col("businesspartnernumber"))
                         & (account == F.col("contractaccount")), F.lit(False))).alias("matches"))


def _status() -> Column:
    """The response status of a delivery attempt; NULL if there was no response."""
    text = F.regexp_extract("event_result_info1", r"^\(POST .*\) (\d+)$", 1)
    return F.when(text != "", text.cast("long"))


def alert_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery outcomes per alert type: attempts, accepted, rejected, transport failures."""
    audit = Tables(spark, root).alerts_audit
    rows = audit.select("event_type", F.to_date("created_at").alias("sent_date"), _status().alias("_s"))
    return rows.groupBy("event_type", "sent_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("_s").between(200, 299), 1)).alias("delivered"),
        F.count(F.when(F.col("_s").isNotNull() & ~F.col("_s").between(200, 299), 1)).alias("rejected"),
        F.count(F.when(F.col("_s").isNull(), 1)).alias("transport_errors"))


def repeat_alert_accounts(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Accounts alerted on at least ``min_days`` distinct days per alert type."""
    audit = Tables(spark, root).alerts_audit
    day = F.to_date("created_at")
    return (audit.groupBy("businesspartnernumber", "contractaccount", "event_type")
            .agg(F.count_distinct(day).cast("int").alias("alert_days"), F.min(day).alias("first_day"),
                 F.max(day).alias("last_day"), F.count(F.lit(1)).alias("attempts"))
            .where(F.col("alert_days") >= min_days))


def leak_alert_outcomes(spark: SparkSession, root: str, as_of=AS_OF, min_flow: float = config.LEAK_MIN_FLOW) -> DataFrame:
    """When the flow of each alerted account first stopped, and how much water ran until then."""
    account = ["businesspartnernumber", "contractaccount"]
    delivered = Tables(spark, root).alerts_audit.where((F.col("event_type") == "leakAlert") & _status().between(200, 299))
    alerts = delivered.groupBy(*account, F.to_date("created_at").alias("alert_date")).agg(F.min("created_at").alias("alerted_at"))
    flows = (loads.union_feeds(spark, root, as_of).withColumn("contractaccount", as_text("contractaccount"))
             .join(alerts.select(*account).distinct(), account, "left_semi")
             .groupBy(*account, "feed", "headend_meter_id", "reading_datetime").agg(F.max("consumption").alias("consumption")))
    return detect.flow_after(alerts, flows, account, min_flow)
