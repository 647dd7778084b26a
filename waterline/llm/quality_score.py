"""Document quality learned from pairs: which of two texts is the better one.

The Bradley-Terry model gives a text a score so that the chance of one text
beating another is the logistic function of their scores' difference. Scores are
linear in features of the text, so training is logistic regression on feature
differences of all pairs of a good and a bad text. A quantile of the training scores,
the share of bad texts, becomes the threshold and is mapped to 0.3.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import GOLDEN, bounded, mix, stored, word_hashes
from waterline.llm.language_id import held_out

THRESHOLD = 0.3
RIDGE = 1e-3
STEPS = 32

# Kinds of bytes: capitals, small letters, digits, sentence marks, other symbols, beyond ASCII.
_KINDS = np.full(256, 6, np.uint8)
for _kind, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)]):
    _KINDS[list(_bytes)] = _kind
NAMES = ["capitals", "small", "digits", "marks", "symbols", "beyond", "length", "word length", "line length",
         "repeated words", "repeated runs", "repeated neighbours", "symbols per word"]
COLUMNS = [name.replace(" ", "_") for name in NAMES]


def features(texts: list[str | None]) -> np.ndarray:
    """One row of features per text, each between 0 and about 1; all 0 for a text without words."""
    blobs = [(t or "").encode() for t in texts]
    n, sizes = len(texts), np.array([len(b) for b in blobs])
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * 7 + _KINDS[np.frombuffer(b"".join(blobs), np.uint8)], minlength=7 * n).reshape(n, 7)
    visible = np.maximum(kinds[:, :6].sum(axis=1), 1)
    words, rows, starts_line = word_hashes(texts)
    count = np.bincount(rows, minlength=n)
    some = np.maximum(count, 1)

    def repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        own = np.sort(mix(hashes + rows.astype(np.uint64)) >> np.uint64(24) | (rows.astype(np.uint64) << np.uint64(40)))
        again = own[1:][own[1:] == own[:-1]]
        return np.bincount((again >> np.uint64(40)).astype(np.int64), minlength=n) / some

    same = rows[2:] == rows[:-2]
    runs = mix(words[:-2] * np.uint64(3) + mix(words[1:-1] * np.uint64(5) + mix(words[2:] + GOLDEN)))[same]
    neighbours = np.bincount(rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])], minlength=n) / some
    lines = np.bincount(rows[starts_line], minlength=n)
    return np.column_stack([
        kinds[:, :6] / visible[:, None], np.log1p(count) / 12, np.minimum(visible / some / 20, 1), np.minimum(count / np.maximum(lines, 1) / 200, 1),
        repeated(words, rows), repeated(runs, rows[:-2][same]), neighbours, np.minimum(kinds[:, 4] / some, 1)])


@dataclass
class Ranking:
    """Weights of the standardised features and the score that stands for the threshold."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.middle) / self.scale, -8, 8) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ["text"]):
        x = features(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in x.T)], ["doc_id", *COLUMNS])


def pair_loss(weights: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss over all pairs of a good and a bad text, and its slope.

    Each row stands for texts of about the same score: their number, then the sums of their features.
    """
    (n, x), (m, y) = ((side[:, 0], side[:, 1:] / side[:, :1]) for side in (good, bad))
    ahead = np.subtract.outer(x @ weights, y @ weights)
    share = np.outer(n / n.sum(), m / m.sum())
    lost = share / (1 + np.exp(np.clip(ahead, -500, 500)))
    loss = (share * np.logaddexp(0, -ahead)).sum() + RIDGE / 2 * weights @ weights
    return float(loss), lost.sum(axis=0) @ y - lost.sum(axis=1) @ x + RIDGE * weights


def lowest(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, steps: int = 50, close: float = 1e-4) -> np.ndarray:
    """Where a convex function, given with its slope, is lowest (BFGS); stops when a step gains less than the share ``close``."""
    (value, slope), inverse = loss(at), np.eye(len(at))
    for step in range(steps):
        way, size = -inverse @ slope, 1.0
        while (found := loss(at + size * way))[0] > value + 1e-4 * size * slope @ way and size > 1e-3:
            size /= 4
        if found[0] >= value:
            break
        moved, turned, gain = size * way, found[1] - slope, value - found[0]
        at, (value, slope) = at + moved, found
        if gain < close * value:
            break
        if (bent := moved @ turned) > 0:
            inverse = inverse if step else inverse * bent / (turned @ turned)
            left = np.eye(len(at)) - np.outer(moved, turned) / bent
            inverse = left @ inverse @ left.T + np.outer(moved, moved) / bent
    return at


def _at_rank(rows: DataFrame, rank: float, n: int) -> float:
    """The value of ``raw`` at a rank from 0 to n - 1, between two rows in proportion; only values close to it are collected."""
    near = [min(max((rank + k) / n, 0.0), 1.0) for k in (-2 - n / 50_000, 2 + n / 50_000)]
    low, high = rows.agg(F.percentile_approx("raw", near, 100_000)).first()[0]
    before = rows.where(F.col("raw") < low).count()
    found = rows.where(F.col("raw").between(low, high)).groupBy("raw").count().toPandas().sort_values("raw")
    ends = before + found["count"].to_numpy().cumsum()
    below, above = (found["raw"].iloc[min(int(np.searchsorted(ends, r, "right")), len(ends) - 1)] for r in (np.floor(rank), np.ceil(rank)))
    return float(below + (above - below) * (rank - np.floor(rank)))


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all texts that ``labels`` (doc_id, quality 0 or 1) marks, each compared with all of the other label.

    NULL ids and labels are ignored. Without texts of both labels the ranking is constant.
    Texts stay where they are; their features are written once. Each step of the search
    sums them up by score, in steps of 1 / STEPS, which stands for all pairs.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int")).distinct()
    schema = ", ".join(["doc_id long", *(f"{c} double" for c in COLUMNS)])
    rows = stored(docs.select("doc_id", "text").mapInArrow(_featured, schema).join(known, "doc_id").drop("doc_id"), "quality-features")
    seen = rows.agg(F.count("*"), F.sum("quality"), *(f(c) for f in (F.avg, F.stddev_pop) for c in COLUMNS)).first()
    n, good, k = seen[0], seen[1] or 0, len(COLUMNS)
    if not 0 < good < n:
        return Ranking(np.zeros(k), np.ones(k), np.zeros(k), 0.0)
    middle, scale = np.array(seen[2:2 + k]), np.array(seen[2 + k:]) + 1e-6
    rows = rows.select("quality", *(F.greatest(F.least((F.col(c) - m) / s, F.lit(8.0)), F.lit(-8.0)).alias(c)
                                    for c, m, s in zip(COLUMNS, middle.tolist(), scale.tolist())))

    def scored(weights: np.ndarray) -> DataFrame:
        return rows.withColumn("raw", sum((F.col(c) * w for c, w in zip(COLUMNS, weights.tolist())), F.lit(0.0)))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        found = (scored(weights).groupBy("quality", F.round(F.col("raw") * STEPS).alias("_at"))
                 .agg(F.count("*").cast("double"), *(F.sum(c) for c in COLUMNS)).drop("_at").toPandas().to_numpy(float))
        return pair_loss(weights, *(found[found[:, 0] == label, 1:] for label in (1, 0)))

    weights = lowest(loss, np.zeros(k))
    return Ranking(middle, scale, weights, _at_rank(scored(weights), (n - 1) * (n - good) / n, n))


def score(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """The quality of every text: (doc_id, score), 0 to 1, higher for better texts.

    NULL counts as empty; an empty text is scored by its features like any other.
    Repeated rows get equal scores. An empty table gives no rows.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, ["text"]):
            scores = ranking.scores(features(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = held_out(F.col("doc_id"), 5, 0)
    return score(docs, train(docs.where(~held), labels.where(~held))).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
