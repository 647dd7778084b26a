"""Find meters that fall silent, from readings as they arrive.

Spark keeps, per meter, the runs of readings without a pause of ``silence`` or more.
A micro-batch extends, joins or adds runs and writes what that changed to the outages
between them: new ones, shortened or split ones, and those that a late reading removed.
Readings that arrive too late are ignored, so runs older than that are final and leave
the state. The changes are only ever added to; the newest one of an outage counts, so a
batch that is repeated after a stop changes nothing.

A meter's latest reading is written as well. Whether it has been silent for long enough
depends on the time at which ``outages`` is asked, so an outage shows while it lasts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waterline import config
from waterline.functions.exprs import arrival_time, ts_literal

SILENCE = dt.timedelta(hours=3)
LATEST_ARRIVAL = dt.timedelta(days=14)
EPOCH = dt.datetime(1970, 1, 1)
CHANGES = "feed string, meter_id string, last_seen long, back_at long, newest boolean"
_STATE = "starts array<long>, ends array<long>"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _since_epoch(c) -> Column:
    return F.timestamp_diff("MICROSECOND", ts_literal(EPOCH), F.col(c))


def _timestamp(c) -> Column:
    return ts_literal(EPOCH) + F.make_dt_interval(secs=(F.col(c) / 1_000_000).cast("decimal(18,6)"))


def merged(runs: Iterable[tuple[int, int]], pause: int) -> list[tuple[int, int]]:
    """The runs in order, those less than ``pause`` apart joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start - out[-1][1] < pause:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _runs(times: np.ndarray, pause: int) -> list[tuple[int, int]]:
    """First and last of the times between which no pause is as long as ``pause``."""
    times = np.sort(times)
    breaks = np.flatnonzero(np.diff(times) >= pause)
    return list(zip(times[np.r_[0, breaks + 1]].tolist(), times[np.r_[breaks, -1]].tolist()))


def _gaps(runs: list[tuple[int, int]]) -> dict[int, int]:
    return {before[1]: after[0] for before, after in zip(runs, runs[1:])}


def _follow(pause: int, lateness: int) -> Callable:
    def follow(key: tuple[str, str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(frames))
        old = list(zip(*state.get)) if state.exists else []
        runs = merged([*old, *_runs(batch["read_at"].to_numpy(), pause)], pause)
        before, after = _gaps(old), _gaps(runs)
        changes = [(*key, seen, back, False) for seen, back in after.items() if before.get(seen) != back]
        changes += [(*key, seen, None, False) for seen in before if seen not in after]
        changes.append((*key, runs[-1][1], None, True))
        final = int(batch["arrived_at"].max()) - lateness
        while len(runs) > 1 and runs[1][0] < final:
            runs.pop(0)
        state.update(tuple(list(side) for side in zip(*runs)))
        out = pd.DataFrame(changes, columns=["feed", "meter_id", "last_seen", "back_at", "newest"])
        yield out.astype({"back_at": "Int64"})
    return follow


class OutageStream:
    """Outages of the meters of both feeds, kept under ``out``."""

    def __init__(self, spark: SparkSession, out: str, silence: dt.timedelta = SILENCE, latest_arrival: dt.timedelta = LATEST_ARRIVAL):
        self.spark, self.changes, self.progress = spark, f"{out}/outage_changes", f"{out}/_outage_stream"
        self.silence, self.latest_arrival = silence, latest_arrival

    def start(self, feed_a: DataFrame, feed_b: DataFrame, available_now: bool = True):
        """Follow both feeds, streams in order of arrival, from where the last run stopped."""
        a = feed_a.select(F.lit("A").alias("feed"), "meter_id", "reading_datetime", "ingest_watermark")
        b = feed_b.select(F.lit("B").alias("feed"), "meter_id", F.col("read_date_time").alias("reading_datetime"), "ingest_watermark")
        rows = (a.unionByName(b).withColumn("arrived", arrival_time("ingest_watermark"))
                .select("feed", "meter_id", _since_epoch("reading_datetime").alias("read_at"), _since_epoch("arrived").alias("arrived_at"))
                .where(F.col("arrived_at").between(F.col("read_at"), F.col("read_at") + _micros(self.latest_arrival))))
        followed = rows.groupBy("feed", "meter_id").applyInPandasWithState(
            _follow(_micros(self.silence), _micros(self.latest_arrival)), CHANGES, _STATE, "update", GroupStateTimeout.NoTimeout)
        writer = followed.writeStream.outputMode("update").foreachBatch(self._write).option("checkpointLocation", self.progress)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _write(self, changes: DataFrame, batch: int) -> None:
        changes.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(self.changes)

    def outages(self, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
        """All outages known so far; ``back_at`` is NULL while one lasts at ``as_of``."""
        meter = ["feed", "meter_id"]
        rows = self.spark.read.schema(f"{CHANGES}, batch long").parquet(self.changes)
        over = (rows.where("NOT newest").groupBy(*meter, "last_seen").agg(F.max_by(F.struct("back_at"), "batch").alias("c"))
                .select(*meter, "last_seen", "c.back_at").where("back_at IS NOT NULL"))
        lasting = rows.where("newest").groupBy(*meter).agg(F.max("last_seen").alias("last_seen")).withColumn("back_at", F.lit(None).cast("long"))
        asked = _micros(config.as_timestamp(as_of) - EPOCH)
        silent = F.coalesce("back_at", F.lit(asked)) - F.col("last_seen")
        return (over.unionByName(lasting).where(silent >= _micros(self.silence))
                .select(*meter, _timestamp("last_seen").alias("last_seen"), _timestamp("back_at").alias("back_at"),
                        (silent / _micros(dt.timedelta(hours=1))).cast("int").alias("hours_silent")))
