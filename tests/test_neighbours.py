"""Nearest neighbours against all pairs: many small cells, equal vectors, few rows, none."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from waterline.operators import neighbours
from waterline.plans import models

SCHEMA = "id struct<kind:string,n:bigint>, vector array<double>"


def search(spark, vectors, k):
    rows = [((str(i % 2), i), v.tolist()) for i, v in enumerate(vectors)]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), k).orderBy("id", "rank").collect():
        found.setdefault(r.id.n, []).append((r["rank"], r.other.n, r.distance))
    return found


def check(vectors, found, k, recall):
    """Whole ranks, true distances, no row twice, and enough rows no farther than the k-th nearest."""
    far = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(axis=2))
    np.fill_diagonal(far, np.inf)
    good = total = 0
    for i, near in found.items():
        ranks, others, distances = zip(*near)
        assert list(ranks) == list(range(1, min(k, len(vectors) - 1) + 1)) and len({i, *others}) == len(others) + 1
        assert np.allclose(distances, far[i, list(others)], atol=1e-9) and list(distances) == sorted(distances)
        good += np.count_nonzero(np.array(distances) <= np.sort(far[i])[len(others) - 1] + 1e-9)
        total += len(others)
    assert len(found) == len(vectors) and good >= recall * total


def test_many_cells(spark, monkeypatch):
    """Daily curves with a peak anywhere, some noise, and a third of all rows equal."""
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    rng = np.random.default_rng(3)
    peak, width = rng.uniform(0, 24, (3000, 1)), rng.uniform(1, 6, (3000, 1))
    away = np.abs((np.arange(24) - peak + 12) % 24 - 12)
    vectors = np.exp(-(away / width) ** 2) + rng.uniform(0, 0.2, (3000, 24))
    vectors /= vectors.sum(axis=1, keepdims=True)
    vectors[::3] = 1 / 24
    check(vectors, search(spark, vectors, 10), 10, 0.9)


@pytest.mark.parametrize("n", [2, 7, 40])
def test_few_rows_are_exact(spark, n):
    vectors = np.random.default_rng(n).uniform(0, 1, (n, 3))
    check(vectors, search(spark, vectors, 10), 10, 1)


def test_one_row_or_none(spark):
    assert search(spark, np.ones((1, 3)), 10) == {} == search(spark, np.ones((0, 3)), 10)


def test_twins_do_not_depend_on_the_amount(spark, sf001):
    found = models.consumption_twins(spark, sf001)
    meters = found.select("feed", "headend_meter_id").distinct().count()
    assert found.count() == meters * min(10, meters - 1) > 0
    hourly = models.loads.union_feeds(spark, sf001)
    once, thrice = (models.load_profiles(hourly.withColumn("consumption", F.col("consumption") * n)).orderBy("feed", "headend_meter_id").collect() for n in (1, 3))
    assert np.allclose([r.profile for r in once], [r.profile for r in thrice])
