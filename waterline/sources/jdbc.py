"""Relational tables over JDBC: parallel, batched reads and writes.

Reads split a numeric or date column into ranges so each task fetches one
slice with its own connection; writes insert in batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 partition_column: str | None = None, lower_bound=None, upper_bound=None,
                 num_partitions: int = 8, fetch_size: int = 10000) -> dict[str, str]:
    """Options of a parallel JDBC read; ``table`` may be a name or a parenthesised query."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    return opts


def read_jdbc(spark: SparkSession, **kwargs) -> DataFrame:
    """A table or query read over JDBC with the options of ``read_options``."""
    return spark.read.format("jdbc").options(**read_options(**kwargs)).load()


def write_options(url: str, table: str, user: str | None = None, password: str | None = None,
                  batch_size: int = 5000, truncate: bool = True,
                  isolation: str = "READ_COMMITTED") -> dict[str, str]:
    """Options of a batched JDBC write; ``truncate`` keeps the table definition on overwrite."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size),
            "truncate": "true" if truncate else "false", "isolationLevel": isolation}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    return opts


def write_jdbc(df: DataFrame, mode: str = "append", max_connections: int = 8, **kwargs) -> None:
    """Write rows over JDBC from at most ``max_connections`` tasks."""
    opts = write_options(**kwargs)
    opts["numPartitions"] = str(max_connections)
    df.write.format("jdbc").options(**opts).mode(mode).save()
