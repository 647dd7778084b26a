"""Keep the daily read table current as readings arrive.

The state holds each meter's last readings of each day inside the load window. A
late reading can become its day's last reading, which changes that day's row and
the next reporting day's difference; an earlier one changes nothing. Each
micro-batch is therefore reduced to its last readings per meter and day and merged
into the state. Only the rows of revised days and of the reporting days after them
are computed anew and upserted, then the revised days of the state. Replaying a
batch changes nothing, and the final table equals the batch daily load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.operators import enrich
from waterline.operators import loads as ld
from waterline.operators import readings as rd
from waterline.schemas import READS_SCHEMA
from waterline.session import saved
from waterline.streaming.hourly import FEEDS, STATE_SCHEMA
from waterline.tables.snapshot import SnapshotTable


class DailyStream:
    """The daily rows of one feed over a fixed window, maintained from a stream of feed rows."""

    def __init__(self, spark: SparkSession, out_root: str, feed: str, normalize: Callable[[DataFrame], DataFrame],
                 dimension: DataFrame, end: dt.date, lookback_days: int, as_of=config.DEFAULT_AS_OF):
        self.spark = spark
        self.feed = feed
        self.keys, self.ties = FEEDS[feed]
        self.normalize = normalize
        self.dimension = dimension
        self.end, self.lookback = end, lookback_days
        self.hi = dt.datetime(end.year, end.month, end.day)
        self.lo = self.hi + dt.timedelta(days=lookback_days)
        self.as_of = as_of
        self.state = SnapshotTable(spark, f"{out_root}/reading_state_{feed}", STATE_SCHEMA)
        self.table = SnapshotTable(spark, f"{out_root}/daily_reads", READS_SCHEMA)

    def _state_like(self, rows: DataFrame) -> DataFrame:
        cols = [F.col(c) if c in rows.columns else F.lit(None).cast(f.dataType).alias(c)
                for c, f in zip(STATE_SCHEMA.fieldNames(), STATE_SCHEMA.fields) if c != "feed"]
        return rows.select(*cols, F.lit(self.feed).alias("feed"))

    def _merged(self, readings: DataFrame) -> DataFrame:
        """Last readings per meter and day after this batch, those it supersedes, and whether it revises their day."""
        arrived = saved(rd.date_window(self._state_like(readings), self.end, self.lookback), "arrived", self.spark)
        rows = rd.last_reading_per_day(arrived.distinct())
        known = self.state.read(feed=self.feed, day_from=self.lo.date(), day_to=self.hi.date())
        both = (known.withColumn("_known", F.lit(True)).unionByName(rows.withColumn("_known", F.lit(False)))
                .groupBy(*STATE_SCHEMA.fieldNames()).agg(F.bool_or("_known").alias("_known")))
        day = Window.partitionBy("meter_id", F.to_date("reading_datetime"))
        return (both.withColumn("_last", F.col("reading_datetime") == F.max("reading_datetime").over(day))
                .withColumn("_revised", F.bool_or(F.col("_last") & ~F.col("_known")).over(day))
                .where("_last OR _revised"))

    def process(self, batch: DataFrame, epoch_id: int | None = None) -> int:
        """Apply one micro-batch of feed rows; returns the number of new last readings."""
        return self.add(self.normalize(batch))

    def add(self, readings: DataFrame, epoch_id: int | None = None) -> int:
        """Apply one micro-batch of normalised readings; returns the number of new last readings."""
        merged = saved(self._merged(readings), "last-readings")
        count = merged.where("_last AND NOT _known").count()
        if count == 0:
            return 0
        last = rd.add_delta(rd.with_previous_in_group(merged.where("_last"), ["meter_id"], ties=self.ties))
        order = Window.partitionBy("meter_id").orderBy(*rd._order("reading_datetime", "reading_value", self.ties))
        deltas = saved(last.withColumn("_after", F.lag("_revised", 1, False).over(order)).where("_revised OR _after"), "revised-days")
        fresh = rd.retention_purge(rd.cadence_purge(rd.conform_reads(deltas), config.DAILY_SECONDS), self.as_of)
        key = "functionallocation" if self.feed == "A" else "utilities_premise"
        fresh = ld._output(fresh.select(*self.keys, "consumption", "read_interval").join(self.dimension, on=key), self.feed)
        revised, k = merged.where("_revised"), ["meter_id", "reading_datetime"]
        changed = revised.select(*k).unionByName(deltas.select(*k)).distinct()
        self.table.upsert(self.feed, changed.withColumnRenamed("meter_id", "headend_meter_id"), fresh)
        self.state.upsert(self.feed, revised.select(*k), revised.where("_last"), key_cols=tuple(k))
        return count

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        writer = self.normalize(stream).writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def feed_a_daily_stream_job(spark: SparkSession, out_root: str, locations, devices, contracts,
                            as_of=config.DEFAULT_AS_OF, end: dt.date | None = None,
                            lookback_days: int = config.DAILY_LOOKBACK_FEED_A) -> DailyStream:
    today = config.as_date(as_of)
    dim = enrich.location_dimension(locations, devices, contracts, today)
    return DailyStream(spark, out_root, "A", ld.feed_a_readings, saved(dim, "locations"), end or today, lookback_days, as_of)


def feed_b_daily_stream_job(spark: SparkSession, out_root: str, installations, devices, contracts,
                            as_of=config.DEFAULT_AS_OF, end: dt.date | None = None,
                            lookback_days: int = config.DAILY_LOOKBACK_FEED_B) -> DailyStream:
    today = config.as_date(as_of)
    dim = enrich.premise_dimension(installations, devices, contracts, today)
    return DailyStream(spark, out_root, "B", ld.feed_b_readings, saved(dim, "premises"), end or today, lookback_days, as_of)
