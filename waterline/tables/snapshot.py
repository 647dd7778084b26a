"""A stored table made of immutable Parquet folders and numbered commits.

Plain Parquet has no DELETE and no atomic multi-partition replace. This table
keeps every write in a new data folder and records, per commit, which
partition folders make up the table::

    <root>/data/<write-id>/p_feed=A/p_day=2024-02-01/part-*.parquet
    <root>/_commits/v=<version>/part-*.parquet     one row per folder of a live partition

A maintenance step (tail replacement, window reload, retention, full refresh)
writes only the partitions it changes into a fresh folder, then publishes a
commit listing those plus the untouched partitions of the previous commit.
Readers use the newest commit, so a replacement is staged completely before it
becomes visible, and emptied or expired partitions simply stop being listed.
Nothing is deleted: folders no commit lists any more can be removed by the
operator's own housekeeping. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("p_feed", T.StringType()),
    T.StructField("p_day", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


_MANIFEST_ARROW = pa.schema([("kind", pa.string()), ("p_feed", pa.string()), ("p_day", pa.date32()), ("path", pa.string()), ("rows_written", pa.int64())])


@dataclass
class CommitResult:
    version: int
    rows_written: int
    committed: bool
    paths: list[str] | None = None


KEPT = "_kept"


def _with_kept(fresh: DataFrame, kept: DataFrame) -> DataFrame:
    """New rows together with earlier ones of the same partitions, which don't count as written."""
    return fresh.withColumn(KEPT, F.lit(False)).unionByName(kept.withColumn(KEPT, F.lit(True)))


class SnapshotTable:
    """A table at ``root`` with ``schema``; partitioned by feed and day when ``partitioned``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partitioned: bool = True,
                 feed_col: str = "feed", time_col: str = "reading_datetime",
                 sort_by: tuple[str, ...] | None = None):
        self.spark = spark
        self.sort_by = list(sort_by) if sort_by else [
            c for c in ("headend_meter_id", "meter_id") if c in schema.fieldNames()][:1] + [time_col]
        self.root = root.rstrip("/")
        self.schema = schema
        self.partitioned = partitioned
        self.feed_col = feed_col
        self.time_col = time_col

    # ---------------------------------------------------------------- commits
    def _children(self, path: str) -> list[str]:
        """Names in a folder of the table's store; none if there is no such folder."""
        sc = self.spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        store = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []

    def _listed(self, *rows: tuple) -> DataFrame:
        """Rows of a manifest, local to the plan so that small joins and writes start no Python workers."""
        names = MANIFEST_SCHEMA.fieldNames()
        return self.spark.createDataFrame(pa.Table.from_pylist([dict(zip(names, r)) for r in rows], _MANIFEST_ARROW), MANIFEST_SCHEMA)

    def version(self) -> int:
        """The newest complete commit, 0 if there is none."""
        folder = f"{self.root}/_commits"
        numbers = sorted((int(n[2:]) for n in self._children(folder) if n.startswith("v=")), reverse=True)
        return next((n for n in numbers if any(f.startswith("part-") for f in self._children(f"{folder}/v={n}"))), 0)

    def manifest(self, version: int | None = None) -> DataFrame:
        """Live partitions of a commit (the newest by default)."""
        version = self.version() if version is None else version
        if version == 0:
            return self._listed()
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_commits/v={version}").where("kind = 'partition'")

    # ----------------------------------------------------------------- reads
    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                .parquet(*paths))

    def _paths(self, manifest: DataFrame) -> list[str]:
        return [r.path for r in manifest.select("path").collect()]

    def read(self, feed: str | None = None, day_from: dt.date | None = None,
             day_to: dt.date | None = None, version: int | None = None) -> DataFrame:
        """Rows of the table, pruned to whole partitions by feed and day when given."""
        m = self._prune(self.manifest(version), feed, day_from, day_to)
        return self._read_paths(self._paths(m))

    def _prune(self, manifest: DataFrame, feed, day_from, day_to) -> DataFrame:
        if feed is not None:
            manifest = manifest.where(F.col("p_feed") == feed)
        if day_from is not None:
            manifest = manifest.where(F.col("p_day") >= F.lit(day_from))
        if day_to is not None:
            manifest = manifest.where(F.col("p_day") <= F.lit(day_to))
        return manifest

    # ---------------------------------------------------------------- writes
    def _stage(self, rows: DataFrame) -> tuple[DataFrame, int, int]:
        """Write rows to a fresh data folder; return its partitions, the row count and that of new rows."""
        self._last_stage_dir = None
        data_dir = f"{self.root}/data/{uuid.uuid4().hex}"
        self._last_stage_dir = data_dir
        obs = Observation("rows_written")
        fresh = F.count_if(~F.col(KEPT)) if KEPT in rows.columns else F.count(F.lit(1))
        rows = rows.observe(obs, F.count(F.lit(1)).alias("n"), fresh.alias("fresh"))
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.partitioned:
            (rows.withColumn("p_feed", F.col(self.feed_col))
             .withColumn("p_day", F.to_date(self.time_col))
             .hint("rebalance", "p_feed", "p_day")
             .sortWithinPartitions("p_feed", "p_day", *self.sort_by)
             .write.partitionBy("p_feed", "p_day").parquet(data_dir))
        else:
            rows.write.parquet(data_dir)
        try:
            seen = obs.get
        except Py4JJavaError:  # Spark gives no counts if it found that there is nothing to write
            seen = {}
        written, fresh = (int(seen.get(k, 0) or 0) for k in ("n", "fresh"))
        if self.partitioned:
            feeds = [f for f in self._children(data_dir) if f.startswith("p_feed=")]
            found = [(f, d) for f in feeds for d in self._children(f"{data_dir}/{f}") if d.startswith("p_day=")]
            parts = self._listed(*[("partition", f[7:], dt.date.fromisoformat(d[6:]), f"{data_dir}/{f}/{d}", None) for f, d in found])
        else:
            parts = self._listed(("partition", None, None, data_dir, None))
        return parts, written, fresh

    def _publish(self, manifest: DataFrame, rows_written: int) -> int:
        version = self.version() + 1
        header = self._listed(("commit", None, None, None, rows_written))
        (manifest.select(*MANIFEST_SCHEMA.fieldNames()).unionByName(header).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/_commits/v={version}"))
        return version

    def commit(self, rows: DataFrame | None, replaced: Column | None = None,
               skip_if_empty: bool = False, add: bool = False) -> CommitResult:
        """Stage ``rows`` and publish a commit.

        Partitions of the previous commit matching ``replaced`` (a condition on
        ``p_feed`` and ``p_day``), and, unless ``add`` is set, any partition the new
        rows also fill, are no longer listed. With ``skip_if_empty`` an empty batch leaves the
        table untouched.
        """
        previous = self.manifest()
        if rows is not None:
            parts, written, fresh = self._stage(rows)
        else:
            parts, written, fresh = self._listed(), 0, 0
        if skip_if_empty and written == 0 and replaced is None:
            return CommitResult(self.version(), 0, False)
        kept = previous
        if replaced is not None:
            kept = kept.where(~F.coalesce(replaced, F.lit(False)))
        if self.partitioned and written and not add:
            kept = kept.join(F.broadcast(parts.select("p_feed", "p_day")), ["p_feed", "p_day"], "left_anti")
        new_manifest = kept.unionByName(parts.select(*MANIFEST_SCHEMA.fieldNames()))
        staged = [self._last_stage_dir] if rows is not None else []
        return CommitResult(self._publish(new_manifest, fresh), fresh, True, staged)

    def read_staged(self, result: CommitResult) -> DataFrame:
        """Exactly the rows one commit wrote, read back from its own data folder."""
        return self._read_paths(result.paths or [])

    # ---------------------------------------------------------- maintenance
    def overwrite(self, rows: DataFrame) -> CommitResult:
        """Replace the whole table, even with zero rows."""
        return self.commit(rows, replaced=F.lit(True))

    def append(self, rows: DataFrame) -> CommitResult:
        """Add rows; a day partition with earlier rows then has several folders, and none is rewritten."""
        return self.commit(rows, skip_if_empty=self.partitioned, add=True)

    def replace_range(self, feed: str, batch: DataFrame, after: dt.datetime | None = None,
                      from_: dt.datetime | None = None, until: dt.datetime | None = None,
                      skip_if_empty: bool = False) -> CommitResult:
        """Replace one feed's rows in a time range with the batch rows in that range.

        The range is ``time > after`` or ``time >= from_``, and ``time <= until``
        when given. Rows of other feeds, and rows of the feed outside the range,
        are kept; day partitions left empty are dropped.
        """
        t = F.col(self.time_col)
        lo_day = (after or from_).date()
        in_range = (t > F.lit(after).cast("timestamp_ntz")) if after is not None else \
            (t >= F.lit(from_).cast("timestamp_ntz"))
        if until is not None:
            in_range = in_range & (t <= F.lit(until).cast("timestamp_ntz"))
        fresh = batch.where((F.col(self.feed_col) == feed) & in_range)
        if skip_if_empty and fresh.isEmpty():
            return CommitResult(self.version(), 0, False)
        affected = (F.col("p_feed") == feed) & (F.col("p_day") >= F.lit(lo_day))
        if until is not None:
            affected = affected & (F.col("p_day") <= F.lit(until.date()))
        touched = self.manifest().where(affected)
        kept_rows = self._read_paths(self._paths(touched)).where(~in_range)
        return self.commit(_with_kept(fresh, kept_rows), replaced=affected)

    def upsert(self, feed: str, keys: DataFrame, rows: DataFrame,
               key_cols: tuple[str, ...] = ("headend_meter_id", "reading_datetime")) -> CommitResult:
        """Replace one feed's rows whose key is in ``keys`` with ``rows`` (whose keys lie in ``keys``).

        A key may name whole days by a column ``p_day``. Only the day partitions of those keys are rewritten.
        """
        days = [r[0] for r in keys.select("p_day" if "p_day" in key_cols else F.to_date(self.time_col)).distinct().collect()]
        if not days:
            return CommitResult(self.version(), 0, False)
        affected = (F.col("p_feed") == feed) & F.col("p_day").isin(days)
        touched = self.manifest().where(affected)
        old = self._read_paths(self._paths(touched)).withColumn("p_day", F.to_date(self.time_col))
        old = old.join(keys.select(*key_cols).distinct(), list(key_cols), "left_anti").select(*self.schema.fieldNames())
        return self.commit(_with_kept(rows.select(*old.columns), old), replaced=affected)

    def purge(self, cutoff: dt.datetime, cadence: int | None = None) -> CommitResult:
        """Drop day partitions before ``cutoff`` and, with ``cadence``, rows of another interval.

        Only partitions that hold an off-cadence row are rewritten; which ones
        is found from a scan of the interval column alone.
        """
        expired = F.col("p_day") < F.lit(cutoff.date())
        manifest = self.manifest()
        live = manifest.where(~expired)
        rewrite_paths: list[str] = []
        if cadence is not None:
            bad = (self._read_paths(self._paths(live))
                   .where((F.col("read_interval") != cadence) | (F.col(self.time_col) < F.lit(cutoff)))
                   .select(F.col(self.feed_col).alias("p_feed"),
                           F.to_date(self.time_col).alias("p_day")).distinct())
            rewrite = live.join(bad, ["p_feed", "p_day"], "left_semi")
            rewrite_paths = self._paths(rewrite)
        if not rewrite_paths:
            if manifest.where(expired).isEmpty():
                return CommitResult(self.version(), 0, False)
            return self.commit(None, replaced=expired)
        rows = (self._read_paths(rewrite_paths)
                .where((F.col("read_interval") == cadence) & (F.col(self.time_col) >= F.lit(cutoff))))
        rewritten = F.col("path").isin(rewrite_paths)
        return self.commit(rows, replaced=expired | rewritten)
