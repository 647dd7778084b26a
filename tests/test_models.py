"""Held-out quality of the bill forecast and sanity of the anomaly scores."""

import datetime as dt

from pyspark.sql import functions as F

from waterline.operators import billing as bl
from waterline.plans import models
from waterline.sources.tables import Tables


def test_forecast_beats_the_training_mean(spark, sf001):
    pred = models.usage_forecast_model(spark, sf001)
    t = Tables(spark, sf001)
    train = (bl.eligible_high_usage(t.billing_reads, t.meters, t.endpoint_types)
             .where(F.col("consumption_gl").isNotNull() & (F.col("meter_reading_time") < F.lit(dt.datetime(2024, 1, 1))))
             .groupBy("meter_id", "register").agg(F.avg(F.col("consumption_gl").cast("double")).alias("m")))
    joined = pred.join(train, ["meter_id", "register"])
    row = joined.agg(F.avg(F.abs(F.col("predicted") - F.col("actual").cast("double"))).alias("model"),
                     F.avg(F.abs(F.col("m") - F.col("actual").cast("double"))).alias("mean"),
                     F.count(F.lit(1)).alias("n")).first()
    assert row.n == pred.count() > 0
    assert row.model <= row.mean


def test_anomaly_scores_are_non_negative(spark, sf001):
    scored = models.usage_anomaly_model(spark, sf001)
    assert scored.where(F.col("score") < 0).count() == 0
    assert scored.select("feed", "headend_meter_id", "reading_date").distinct().count() == scored.count()


def test_clustering_makes_the_profiles_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    start = dt.datetime(2024, 2, 1)
    rows = [("A", f"m{m}", start + dt.timedelta(hours=h), float(h % (m + 2))) for m in range(8) for h in range(24)]
    hourly = spark.createDataFrame(rows, "feed string, headend_meter_id string, reading_datetime timestamp_ntz, consumption double")
    monkeypatch.setattr(models.loads, "union_feeds", lambda *a: hourly.mapInPandas(counted, hourly.schema))
    found = models.meter_profile_clusters(spark, "").collect()
    assert len(found) == 8 and len({r.cluster for r in found}) > 1
    assert seen.value == len(rows)
