"""The nightly run: a repeated run changes nothing, quarantined readings are stored, every alert is audited once."""

from waterline.operators.delivery import AcceptingTransport
from waterline.plans import billing, enrichment, maintenance
from waterline.schemas import AUDIT_SCHEMA
from waterline.session import work_path
from waterline.tables.snapshot import SnapshotTable


def test_second_run_changes_nothing(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", work_path(spark, "run-test")
    jobs = ["hourly_feed_a", "hourly_feed_b", "leak_alerts"]
    first = {r.job: r.rows_written for r in maintenance.run_jobs(spark, root, out, enabled=jobs, transport=AcceptingTransport()).collect()}
    hourly = maintenance.reads_table(spark, f"{out}/hourly_reads")
    before = hourly.read()
    second = {r.job: r.rows_written for r in maintenance.run_jobs(spark, root, out, enabled=jobs, transport=AcceptingTransport()).collect()}
    assert first["hourly_feed_a"] > 10 * second["hourly_feed_a"]  # only the tail after the mark is loaded again
    after = hourly.read()
    assert before.count() == after.count() and before.exceptAll(after).isEmpty()
    alerts = billing.leak_alerts(spark, root).count()
    assert first["leak_alerts"] == second["leak_alerts"] == alerts > 0
    assert SnapshotTable(spark, f"{out}/alerts_audit", AUDIT_SCHEMA, partitioned=False).read().count() == alerts
    unmatched = enrichment.unmatched_readings(spark, root)
    stored = SnapshotTable(spark, f"{out}/unmatched_readings", unmatched.schema, partitioned=False)
    assert stored.read().count() == unmatched.count()
