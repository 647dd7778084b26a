"""Learned views of the meter data: bill forecasts, anomaly scores and load-profile clusters.

All of them run as Spark jobs: per-register histories are bounded by the
billing cadence, per-meter statistics use approximate percentiles that
combine map-side, and clustering uses Spark ML's distributed k-means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline import config
from waterline.functions.exprs import ts_literal
from waterline.operators import billing as bl
from waterline.operators.neighbours import nearest
from waterline.plans import loads
from waterline.session import saved
from waterline.sources.tables import Tables

AS_OF = config.DEFAULT_AS_OF
KEY = ["meter_id", "register"]


def _median(sorted_values: Column) -> Column:
    n = F.size(sorted_values)
    mid = (n / 2).cast("int")
    odd = F.element_at(sorted_values, mid + 1)
    even = (F.element_at(sorted_values, F.greatest(mid, F.lit(1))) + F.element_at(sorted_values, mid + 1)) / 2
    return F.when(n == 0, None).when(n % 2 == 1, odd).otherwise(even)


def _candidates(history: Column) -> dict[str, Column]:
    """Forecasts of the next bill from the earlier bills of a register."""
    ordered = F.array_sort(history)
    recent = F.array_sort(F.slice(history, F.greatest(F.size(history) - 5, F.lit(1)), 6))
    mean = F.aggregate(history, F.lit(0.0), lambda acc, x: acc + x) / F.size(history)
    return {"mean": mean, "median": _median(ordered), "recent_median": _median(recent)}


def usage_forecast_model(spark: SparkSession, root: str, split: dt.datetime = dt.datetime(2024, 1, 1),
                         min_history: int = 3) -> DataFrame:
    """Forecast each register's first periodic bill after ``split`` from its earlier bills.

    The forecasting rule (mean, median or median of the six latest bills) is
    chosen by a backtest on training data only: predicting each register's
    last training bill from the bills before it.
    """
    t = Tables(spark, root)
    rows = (bl.eligible_high_usage(t.billing_reads, t.meters, t.endpoint_types)
            .where(F.col("consumption_gl").isNotNull())
            .select(*KEY, "meter_reading_time", F.col("consumption_gl").alias("actual")))
    w = Window.partitionBy(*KEY).orderBy("meter_reading_time", "actual")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    train = rows.where(F.col("meter_reading_time") < ts_literal(split))
    hist = train.withColumn("_h", F.collect_list(F.col("actual").cast("double")).over(before)) \
        .withColumn("_last", F.lead("meter_reading_time").over(w).isNull())
    backtest = hist.where(F.col("_last") & (F.size("_h") >= min_history))
    cands = _candidates(F.col("_h"))
    errors = backtest.agg(*[F.avg(F.abs(c - F.col("actual").cast("double"))).alias(n)
                            for n, c in cands.items()]).first().asDict()
    choice = min((v, n) for n, v in errors.items() if v is not None)[1] if any(
        v is not None for v in errors.values()) else "mean"
    history = train.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("meter_reading_time", F.col("actual").cast("double").alias("v"))))
        .alias("_s"))
    history = history.select(*KEY, F.transform("_s", lambda s: s["v"]).alias("_h"))
    later = rows.where(F.col("meter_reading_time") >= ts_literal(split))
    first = (later.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))
    targets = first.join(history, KEY).where(F.size("_h") >= min_history)
    return targets.select(*KEY, "meter_reading_time", _candidates(F.col("_h"))[choice].alias("predicted"),
                          "actual")


def usage_anomaly_model(spark: SparkSession, root: str, as_of=AS_OF, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each meter-day's consumption against the meter's own median and spread.

    score = |x - median| / (1.4826 x median absolute deviation); days above
    ``threshold`` are flagged for investigation. A meter whose days are mostly equal
    has no median deviation; 1.2533 x the mean deviation takes its place.
    """
    daily = (loads.combined_daily(spark, root, as_of)
             .groupBy("feed", "headend_meter_id", "reading_datetime")
             .agg(F.max("consumption").cast("double").alias("x")))
    meter = ["feed", "headend_meter_id"]
    med = daily.groupBy(*meter).agg(F.percentile_approx("x", 0.5, 10000).alias("median"))
    dev = daily.join(med, meter).withColumn("_ad", F.abs(F.col("x") - F.col("median")))
    mad = dev.groupBy(*meter).agg(F.percentile_approx("_ad", 0.5, 10000).alias("mad"), F.avg("_ad").alias("_mean_ad"))
    scored = dev.join(mad, meter).withColumn(
        "score", F.when(F.col("mad") > 0, F.col("_ad") / (F.lit(1.4826) * F.col("mad")))
        .when(F.col("_mean_ad") > 0, F.col("_ad") / (F.lit(1.2533) * F.col("_mean_ad"))))
    return scored.select(*meter, F.to_date("reading_datetime").alias("reading_date"),
                         F.col("x").alias("consumption"), "median", "mad", "score",
                         F.coalesce(F.col("score") > threshold, F.lit(False)).alias("flagged"))


def load_profiles(hourly: DataFrame) -> DataFrame:
    """The share of each hour of the day in a meter's average use: (feed, headend_meter_id, profile).

    ``hourly`` has the columns of the hourly table. Hours without readings count as 0;
    meters without any use have no profile.
    """
    hourly = hourly.groupBy("feed", "headend_meter_id", "reading_datetime").agg(F.max("consumption").cast("double").alias("x"))
    meter = ["feed", "headend_meter_id"]
    prof = (hourly.groupBy(*meter, F.hour("reading_datetime").alias("h")).agg(F.avg("x").alias("v")))
    wide = prof.groupBy(*meter).agg(F.map_from_entries(F.collect_list(F.struct("h", "v"))).alias("_m"))
    values = F.array(*[F.coalesce(F.col("_m")[h], F.lit(0.0)) for h in range(24)])
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return (wide.withColumn("_v", values).withColumn("_t", total).where(F.col("_t") > 0)
            .select(*meter, F.transform("_v", lambda x: x / F.col("_t")).alias("profile")))


def meter_profile_clusters(spark: SparkSession, root: str, as_of=AS_OF, k: int = 4,
                           seed: int = 7) -> DataFrame:
    """Cluster meters by the shape of their average 24-hour load profile (k-means to convergence)."""
    # Fitting and assigning both read the profiles, so they are made only once.
    profiles = saved(load_profiles(loads.union_feeds(spark, root, as_of)), "profiles")
    shaped = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features",
                   predictionCol="cluster").fit(shaped)
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    return model.transform(shaped).select("feed", "headend_meter_id", F.col("cluster").cast("int"),
                                          peak.cast("int").alias("peak_hour"), "profile")


def consumption_twins(spark: SparkSession, root: str, as_of=AS_OF, twins: int = 10) -> DataFrame:
    """The meters whose daily rhythm is most like each meter's, however much water they use.

    They are a peer group: a meter that departs from its twins deserves a look. Meters
    without any use take no part.
    """
    profiles = load_profiles(loads.union_feeds(spark, root, as_of))
    found = nearest(profiles.select(F.struct("feed", "headend_meter_id").alias("id"), F.col("profile").alias("vector")), twins)
    return found.select("id.feed", "id.headend_meter_id", "rank", F.col("other.feed").alias("twin_feed"),
                        F.col("other.headend_meter_id").alias("twin_meter_id"), "distance")
