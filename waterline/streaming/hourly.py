"""Keep the hourly read table current as readings arrive, late and repeated ones included.

Each micro-batch (``foreachBatch``) is applied as an upsert:

1. Readings older than retention are left out, so a meter whose clock was reset
   doesn't open years of state. The others are added to the per-meter reading state.
2. A stored hourly row depends only on readings at most one cadence before
   it (a row further from its predecessor is purged), so a reading can change
   only rows of its own day and of the next one.
3. Those days of its meter are recomputed from the state of the neighbouring days,
   with the same operators as the batch load, which also count repeats once. They
   replace the meter's stored rows; only the touched day partitions are rewritten.

A batch replayed after a stop (Structured Streaming re-runs an uncommitted batch)
only adds repeats to the state and yields the same table, and the final table
equals the batch load over all readings whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline import config
from waterline.functions.exprs import ts_literal
from waterline.operators import enrich
from waterline.operators import loads as ld
from waterline.operators import readings as rd
from waterline.schemas import READS_SCHEMA
from waterline.session import saved
from waterline.tables.snapshot import SnapshotTable

STATE_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()), T.StructField("functionallocation", T.StringType()),
    T.StructField("utilities_premise", T.StringType()), T.StructField("reading_datetime", T.TimestampNTZType()),
    T.StructField("reading_value", T.DecimalType(18, 3)), T.StructField("unit_of_measure", T.StringType()),
    T.StructField("timezone", T.StringType()), T.StructField("feed", T.StringType()),
])

FEEDS = {
    "A": (ld.FEED_A_KEYS, ld.FEED_A_TIES),
    "B": (ld.FEED_B_KEYS, ld.FEED_B_TIES),
}


class HourlyStream:
    """The hourly rows of one feed, maintained from a stream of raw feed rows."""

    def __init__(self, spark: SparkSession, out_root: str, feed: str, normalize: Callable[[DataFrame], DataFrame],
                 dimension: DataFrame, as_of=config.DEFAULT_AS_OF, cadence: int = config.HOURLY_SECONDS):
        self.spark = spark
        self.feed = feed
        self.keys, self.ties = FEEDS[feed]
        self.normalize = normalize
        self.dimension = dimension
        self.as_of = as_of
        self.cadence = cadence
        self.state = SnapshotTable(spark, f"{out_root}/reading_state_{feed}", STATE_SCHEMA)
        self.table = SnapshotTable(spark, f"{out_root}/hourly_reads", READS_SCHEMA)

    def _state_like(self, rows: DataFrame) -> DataFrame:
        cols = [F.col(c) if c in rows.columns else F.lit(None).cast(f.dataType).alias(c)
                for c, f in zip(STATE_SCHEMA.fieldNames(), STATE_SCHEMA.fields) if c != "feed"]
        return rows.select(*cols, F.lit(self.feed).alias("feed"))

    def process(self, batch: DataFrame, epoch_id: int | None = None) -> int:
        """Apply one micro-batch of feed rows; returns the number of readings it added."""
        return self.add(self.normalize(batch))

    def add(self, readings: DataFrame, epoch_id: int | None = None) -> int:
        """Apply one micro-batch of normalised readings; returns the number of readings it added."""
        kept_from = config.retention_cutoff(self.as_of) - dt.timedelta(seconds=self.cadence)
        rows = self._state_like(readings).where(F.col("reading_datetime") >= ts_literal(kept_from))
        added = self.state.append(rows)
        if not added.committed:
            return 0
        days = self.state.read_staged(added).select("meter_id", F.to_date("reading_datetime").alias("_d")).distinct()
        days = saved(days, "arrived-days")
        lo, hi = days.agg(F.min("_d"), F.max("_d")).first()

        def around(before: int) -> DataFrame:
            near = F.explode(F.sequence(F.date_sub("_d", before), F.date_add("_d", 1)))
            return days.select("meter_id", near.alias("p_day")).distinct()

        known = self.state.read(feed=self.feed, day_from=lo - dt.timedelta(days=1), day_to=hi + dt.timedelta(days=1))
        known = known.withColumn("p_day", F.to_date("reading_datetime")).join(around(1), ["meter_id", "p_day"], "left_semi")
        deltas = rd.add_delta(rd.with_previous_reading(known.select(*self.keys), ["meter_id"], ties=self.ties))
        fresh = rd.retention_purge(rd.cadence_purge(rd.conform_reads(deltas), self.cadence), self.as_of)
        fresh = fresh.withColumn("p_day", F.to_date("reading_datetime")).join(around(0), ["meter_id", "p_day"], "left_semi").drop("p_day")
        key = "functionallocation" if self.feed == "A" else "utilities_premise"
        out = ld._output(fresh.join(self.dimension, on=key), self.feed)
        touched = around(0).withColumnRenamed("meter_id", "headend_meter_id")
        self.table.upsert(self.feed, touched, out, key_cols=("headend_meter_id", "p_day"))
        return added.rows_written

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Run the stream with ``foreachBatch`` and a checkpoint of its progress.

        Rows are normalised inside the stream, so that only the columns of a reading are read.
        """
        writer = self.normalize(stream).writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def feed_a_stream_job(spark: SparkSession, out_root: str, locations, devices, contracts,
                      as_of=config.DEFAULT_AS_OF) -> HourlyStream:
    dim = enrich.location_dimension(locations, devices, contracts, config.as_date(as_of))
    return HourlyStream(spark, out_root, "A", ld.feed_a_readings, saved(dim, "locations"), as_of)


def feed_b_stream_job(spark: SparkSession, out_root: str, installations, devices, contracts,
                      as_of=config.DEFAULT_AS_OF) -> HourlyStream:
    dim = enrich.premise_dimension(installations, devices, contracts, config.as_date(as_of))
    return HourlyStream(spark, out_root, "B", ld.feed_b_readings, saved(dim, "premises"), as_of)
