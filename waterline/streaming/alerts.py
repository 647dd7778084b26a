"""Deliver alerts as they are raised, once per alert and run date, with an audit row per attempt.

After each micro-batch the current alerts are compared with the keys already
sent for the run date (a small stored table); only new alerts are delivered
and audited, then the keys of those accepted are recorded, so that refused and
failed ones are tried again. A replay after a stop between the
audit and the key record re-sends with the same idempotency key, which the
service uses to drop the repeat.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline import config
from waterline.operators import billing as bl
from waterline.operators import detect
from waterline.operators.delivery import idempotency_key
from waterline.plans.alerts import HIGH_USAGE_URL, LEAK_URL, deliver_and_audit
from waterline.schemas import AUDIT_SCHEMA
from waterline.session import saved
from waterline.sources.tables import Tables
from waterline.streaming import daily, hourly
from waterline.tables.snapshot import SnapshotTable

SENT_SCHEMA = T.StructType([T.StructField("alert_key", T.StringType())])


class AlertEmitter:
    """Sends each alert of one type at most once per run date and audits every attempt."""

    def __init__(self, spark: SparkSession, out_root: str, alert_type: str, url: str,
                 transport: Callable | None = None, headers: dict[str, str] | None = None,
                 as_of=config.DEFAULT_AS_OF):
        self.spark = spark
        self.alert_type, self.url = alert_type, url
        self.transport, self.headers, self.as_of = transport, headers, as_of
        self.sent = SnapshotTable(spark, f"{out_root}/sent_{alert_type}", SENT_SCHEMA, partitioned=False)
        self.audit = SnapshotTable(spark, f"{out_root}/alerts_audit", AUDIT_SCHEMA, partitioned=False)

    def emit(self, alerts: DataFrame) -> int:
        """Deliver the alerts not sent yet for this run date; returns how many were sent."""
        if "equipmentnumber" not in alerts.columns:
            alerts = alerts.withColumn("equipmentnumber", F.lit(None).cast("string"))
        as_of_text = config.as_timestamp(self.as_of).strftime("%Y-%m-%dT%H:%M:%SZ")
        keyed = alerts.withColumn("alert_key", idempotency_key(F.lit(self.alert_type), as_of_text, alerts.columns))
        fresh = keyed.join(self.sent.read(), "alert_key", "left_anti").cache()
        if fresh.isEmpty():
            fresh.unpersist()
            return 0
        rows = deliver_and_audit(fresh.drop("alert_key"), self.alert_type, self.url, self.audit,
                                 self.as_of, self.transport, self.headers)
        sent = rows.count()
        accepted = rows.where(F.col("event_result_info1").rlike(r"\) 2\d\d$"))
        self.sent.commit(accepted.select(idempotency_key(F.lit(self.alert_type), as_of_text, rows.columns).alias("alert_key")).distinct())
        fresh.unpersist()
        return sent


class AlertStream:
    """Leak and high-usage alerts, sent as soon as arriving readings raise them.

    The hourly table, and for high usage the daily one, are kept below ``out``; run one
    feed at a time, since a stored table has one writer. ``kinds`` names the alerts wanted.
    """

    def __init__(self, spark: SparkSession, out: str, t: Tables, transport: Callable | None = None,
                 headers: dict[str, str] | None = None, as_of=config.DEFAULT_AS_OF, kinds: Sequence[str] = ("leak", "high_usage")):
        self.out, self.as_of = out, as_of
        a, b = (t.locations, t.devices, t.contracts, as_of), (t.installations, t.devices, t.contracts, as_of)
        self.hourly = {"A": hourly.feed_a_stream_job(spark, out, *a), "B": hourly.feed_b_stream_job(spark, out, *b)}
        self.raised, self.daily = {"leak": self.leaks}, {}
        if "high_usage" in kinds:
            self.raised["high_usage"] = self.high_usage
            self.daily = {"A": daily.feed_a_daily_stream_job(spark, f"{out}/daily", *a), "B": daily.feed_b_daily_stream_job(spark, f"{out}/daily", *b)}
            eligible = bl.eligible_high_usage(t.billing_reads, t.meters, t.endpoint_types)
            self.billed = saved(bl.last_billed_read(eligible), "last-billed")
            self.baseline = saved(bl.usage_baseline(eligible, bl.next_read(t.read_schedule, as_of), as_of), "baseline")
        urls = {"leak": LEAK_URL, "high_usage": HIGH_USAGE_URL}
        self.emitters = {kind: AlertEmitter(spark, out, kind, urls[kind], transport, headers, as_of) for kind in kinds}

    def leaks(self) -> DataFrame:
        """Leak alerts of the readings that have arrived."""
        since = config.as_timestamp(self.as_of) - dt.timedelta(hours=config.LEAK_WINDOW_HOURS)
        return detect.leak_alerts(self.hourly["A"].table.read(day_from=since.date()), self.as_of)

    def high_usage(self) -> DataFrame:
        """High-usage alerts of the readings that have arrived."""
        return bl.high_usage_alerts(bl.period_usage(self.daily["A"].table.read(), self.billed), self.baseline)

    def audit(self) -> DataFrame:
        """One row per attempt to deliver an alert."""
        return next(iter(self.emitters.values())).audit.read()

    def start(self, feed: str, stream: DataFrame, available_now: bool = True):
        """Follow one feed from where its last run stopped."""
        spark = stream.sparkSession

        def process(batch: DataFrame, epoch: int) -> None:
            # The two tables don't depend on each other, so they are brought up to date side by side.
            jobs = [tables[feed] for tables in (self.hourly, self.daily) if feed in tables]
            with ThreadPoolExecutor(len(jobs)) as pool:
                for done in [pool.submit(inheritable_thread_target(spark)(job.add), batch, epoch) for job in jobs]:
                    done.result()
            for kind, emitter in self.emitters.items():
                emitter.emit(self.raised[kind]())

        writer = self.hourly[feed].normalize(stream).writeStream.foreachBatch(process).option("checkpointLocation", f"{self.out}/_alerts_{feed}")
        return (writer.trigger(availableNow=True) if available_now else writer).start()
