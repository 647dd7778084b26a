"""Spark session settings and the shared work folder.

Jobs that write stored tables or export files put them under the folder the
cluster names in ``spark.checkpoint.dir``. The library never invents a
machine-local folder on a cluster: it reads the setting from the session and
only sets one for a local session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "waterline",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC session time and no web UI."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; a local session without the
    setting gets a fresh folder of its own. A cluster session without it is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waterline-checkpoints-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's output, under the shared folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/waterline/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written once under the shared folder and read back, so a lost executor costs a reread only.

    A stream hands its batches over in a session that doesn't adapt plans to the data's
    size; with ``reader`` the rows go on in that session instead.
    """
    spark = reader or df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
