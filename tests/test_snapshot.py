"""Stored-table commits: tail replacement, window replacement, purges and full refresh."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import dec, ts
from waterline.schemas import NEXT_READ_SCHEMA, READS_SCHEMA
from waterline.session import work_path
from waterline.tables.snapshot import SnapshotTable


def reads(spark, rows):
    full = [(m, None, t, None, dec("1"), None, dec(c), i, None, None, None, None, None, None, None, None, None, f)
            for m, t, c, i, f in rows]
    return spark.createDataFrame(full, READS_SCHEMA)


def table(spark):
    return SnapshotTable(spark, work_path(spark, "snapshot-test"), READS_SCHEMA)


def test_replace_tail_keeps_other_feeds_and_drops_emptied_days(spark):
    t = table(spark)
    t.commit(reads(spark, [("a", ts("2024-01-01 10:00"), "1", 3600, "A"), ("a", ts("2024-01-03 10:00"), "1", 3600, "A"),
                           ("b", ts("2024-01-01 00:00"), "2", 3600, "B"), ("b", ts("2024-01-02 05:00"), "2", 3600, "B"),
                           ("b", ts("2024-01-03 05:00"), "2", 3600, "B")]))
    batch = reads(spark, [("b", ts("2024-01-02 06:00"), "9", 3600, "B")])
    for _ in range(2):
        t.replace_range("B", batch, after=ts("2024-01-01 00:00"))
    got = sorted((r.feed, r.reading_datetime, r.consumption) for r in t.read().collect())
    assert got == [("A", ts("2024-01-01 10:00"), dec("1")), ("A", ts("2024-01-03 10:00"), dec("1")),
                   ("B", ts("2024-01-01 00:00"), dec("2")), ("B", ts("2024-01-02 06:00"), dec("9"))]
    assert t.manifest().where(F.col("p_feed") == "B").count() == 2


def test_empty_batch_leaves_table_untouched(spark):
    t = table(spark)
    t.commit(reads(spark, [("a", ts("2024-01-01 10:00"), "1", 3600, "A")]))
    v = t.version()
    r = t.replace_range("A", reads(spark, []), after=ts("2024-01-01 00:00"), skip_if_empty=True)
    assert not r.committed and t.version() == v and t.read().count() == 1


def test_purge_drops_old_partitions_and_off_cadence_rows(spark):
    t = table(spark)
    t.commit(reads(spark, [("a", ts("2023-01-31 23:00"), "1", 3600, "A"), ("a", ts("2023-02-01 00:00"), "1", 3600, "A"),
                           ("a", ts("2023-02-01 02:00"), "1", 7200, "A")]))
    t.purge(dt.datetime(2023, 2, 1), 3600)
    assert [r.reading_datetime for r in t.read().collect()] == [ts("2023-02-01 00:00")]


def test_full_refresh_can_empty_a_table(spark):
    t = SnapshotTable(spark, work_path(spark, "refresh-test"), NEXT_READ_SCHEMA, partitioned=False)
    t.overwrite(spark.createDataFrame([("R1", dt.date(2024, 3, 5))], NEXT_READ_SCHEMA))
    t.overwrite(spark.createDataFrame([("R2", dt.date(2024, 3, 6))], NEXT_READ_SCHEMA))
    assert [r.meter_reading_unit for r in t.read().collect()] == ["R2"]
    t.overwrite(spark.createDataFrame([], NEXT_READ_SCHEMA))
    assert t.read().count() == 0 and t.version() == 3
