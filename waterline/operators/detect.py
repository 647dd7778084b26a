"""Detection over the hourly table: leaks and related flow indicators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import as_text, ts_literal


def leak_alerts(hourly_rows: DataFrame, as_of=config.DEFAULT_AS_OF,
                window_hours: int = config.LEAK_WINDOW_HOURS,
                min_flow: float = config.LEAK_MIN_FLOW) -> DataFrame:
    """Accounts whose every hourly consumption in the trailing window exceeds the minimum flow.

    All meters and registers of an account are pooled; one row at or below the
    flow clears the account. The minimum is combined map-side before the
    shuffle, so a hot account costs one partial row per task.
    """
    since = config.as_timestamp(as_of) - dt.timedelta(hours=window_hours)
    return (hourly_rows.where(F.col("reading_datetime") > ts_literal(since))
            .groupBy("businesspartnernumber", "contractaccount")
            .agg(F.min("consumption").alias("_min"))
            .where(F.col("_min") > F.lit(min_flow))
            .select("businesspartnernumber", as_text("contractaccount").alias("contractaccount")))


def flow_after(alerts: DataFrame, flows: DataFrame, account: list[str], min_flow: float = config.LEAK_MIN_FLOW) -> DataFrame:
    """For each alert, when its account's flow first stopped and what ran until then.

    ``alerts`` has the account and ``alerted_at``, ``flows`` the account, a time and the
    consumption of one meter. An account's readings are summed per time first. Alerts and
    times are then walked through once, from the latest back, with the totals since and
    the last stop passed: no alert is paired with the readings after it.
    """
    times = flows.groupBy(*account, F.col("reading_datetime").alias("at")).agg(
        F.count("*").alias("n"), F.sum("consumption").cast("decimal(38,2)").alias("gallons"), F.min("consumption").alias("least"))
    events = times.withColumn("alert", F.lit(None)).unionByName(
        alerts.select(*account, F.col("alerted_at").alias("at"), F.struct(*alerts.columns).alias("alert")), allowMissingColumns=True)
    back = Window.partitionBy(*account).orderBy(F.col("at").desc(), F.col("alert").isNull())
    since = events.select("*", *[F.coalesce(F.sum(c).over(back), F.lit(0)).cast(t).alias(f"{c}_since") for c, t in (("n", "long"), ("gallons", "decimal(38,2)"))])
    stop = F.when(F.col("least") <= min_flow, F.struct("at", "n_since", "gallons_since"))
    found = since.withColumn("stop", F.last(stop, ignorenulls=True).over(back)).where(F.col("alert").isNotNull())
    return found.select("alert.*", F.col("stop.at").alias("stopped_at"),
                        (F.col("n_since") - F.coalesce("stop.n_since", F.lit(0))).alias("readings_running"),
                        (F.col("gallons_since") - F.coalesce("stop.gallons_since", F.lit(0))).cast("decimal(38,2)").alias("gallons_running"))
