"""Language of documents by a small convolutional network over bytes.

The network slides filters of two, three and four bytes over a window of fixed
length, keeps the best response of each filter and turns them into language
probabilities. It is trained in numpy on windows of labelled texts. A text is
cut into windows from end to end; its probabilities are the windows' means,
weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import bounded

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TRAINING_TEXTS = 3000
LEAST_PER_LANGUAGE = 100
WINDOWS_PER_TEXT = 2
EPOCHS = 6
LEAST_STEPS = 150
BLOCK = 128
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """The text as rows of WINDOW bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Filters as tables: a response is the sum of one entry per byte under the filter."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """For each width, the response of every filter at every place: (window, place, filter)."""
        out = []
        for table in self.filters:
            places = x.shape[1] - len(table) + 1
            out.append(sum(table[k][x[:, k:k + places]] for k in range(len(table))))
        return out

    def train(self, x: np.ndarray, y: np.ndarray, seed: int = 2) -> ByteNetwork:
        """Minimise the cross-entropy with Adam; only the place of a filter's best response learns."""
        rng, weights = np.random.default_rng(seed), [*self.filters, self.dense]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        parts = max(1, len(x) // 64)
        for _ in range(max(EPOCHS, -(-LEAST_STEPS // parts))):  # few texts are gone through more often
            for part in np.array_split(rng.permutation(len(x)), parts):
                bytes_, responses = x[part], self.responses(x[part])
                best = [r.argmax(axis=1) for r in responses]
                pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
                features = np.append(np.tanh(pooled), np.ones((len(part), 1), np.float32), axis=1)
                error = softmax(features @ self.dense)
                error[np.arange(len(part)), y[part]] -= 1
                back = (error @ self.dense[:-1].T) * (1 - features[:, :-1] ** 2) / len(part)
                slopes = []
                for k, table in enumerate(self.filters):
                    slope, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                    for offset in range(len(table)):
                        seen = np.take_along_axis(bytes_, best[k] + offset, axis=1)
                        np.add.at(slope[offset], (seen, np.arange(FILTERS)[None, :]), own)
                    slopes.append(slope)
                slopes.append(features.T @ error / len(part))
                step += 1
                for w, m, s, g in zip(weights, means, squares, slopes):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self

    def pairs(self) -> list[list[np.ndarray]]:
        """The filters' entries summed for two bytes at a time, so that scoring looks up half as often."""
        return [[(t[k][:, None] + t[k + 1][None, :]).reshape(65536, FILTERS) if k + 1 < len(t) else t[k] for k in range(0, len(t), 2)]
                for t in self.filters]

    def probabilities(self, x: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window."""
        out = []
        for start in range(0, len(x), BLOCK):
            single = x[start:start + BLOCK].astype(np.int32)
            double = single[:, :-1] * 256 + single[:, 1:]
            pooled = []
            for width, tables in zip(WIDTHS, pairs):
                places = x.shape[1] - width + 1
                response = None
                for k, table in enumerate(tables):
                    read = np.take(table, (double if len(table) > 256 else single)[:, 2 * k:2 * k + places], axis=0)
                    response = read if response is None else np.add(response, read, out=response)
                pooled.append(response.max(axis=1))
            features = np.tanh(np.concatenate(pooled, axis=1))
            out.append(softmax(features @ self.dense[:-1] + self.dense[-1]))
        return np.concatenate(out)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _training_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ["text"]):
        found = []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            rows = windows(text.encode())
            for k in np.unique(np.linspace(0, len(rows) - 1, WINDOWS_PER_TEXT).astype(int)):
                found.append((lang, rows[k].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.string()), pa.array([b for _, b in found], pa.binary())], ["lang", "bytes"])


def quota(counts: list[int]) -> float:
    """How many texts a language may give, so that all give about TRAINING_TEXTS; what small ones leave goes to the others."""
    left, level = TRAINING_TEXTS, 0.0
    for k, n in enumerate(sorted(counts)):
        level = left / (len(counts) - k)
        if n > level:
            break
        left, level = left - n, float(n)
    return max(level, LEAST_PER_LANGUAGE)


def training_texts(labelled: DataFrame) -> DataFrame:
    """Different texts of every language, chosen by their hash: all of a small language and about ``quota`` of others."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = usable.select("lang", "hash").distinct().groupBy("lang").count().collect()
    level = quota([r["count"] for r in counts])
    limits = labelled.sparkSession.createDataFrame([(r.lang, int(min(1.0, level / r["count"]) * (1 << 30))) for r in counts], "lang string, below long")
    return (usable.join(F.broadcast(limits), "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.col("below"))
            .dropDuplicates(["lang", "hash"]).select("lang", "text"))


def train(labelled: DataFrame) -> ByteNetwork | None:
    """A network that learns from ``text`` and ``lang``; None if no row has both.

    It learns every language that a row is labelled with, from up to WINDOWS_PER_TEXT
    windows spread over each of the ``training_texts``.
    """
    rows = training_texts(labelled).mapInArrow(_training_windows, "lang string, bytes binary").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["lang", "bytes"])
    languages = sorted(set(rows["lang"]))
    x = np.frombuffer(b"".join(rows["bytes"]), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(languages).train(x, np.searchsorted(languages, rows["lang"].to_numpy(str)))


def identify(docs: DataFrame, network: ByteNetwork | None, *columns: str) -> DataFrame:
    """The named columns of ``docs`` with ``_lang`` and ``_lang_score``.

    Needs ``text``. A text that is NULL or has no letter gets 'und' and score 0, as
    do all texts if there is no network. Repeated rows get equal answers. An empty
    table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        pairs = known.pairs() if known else []
        for batch in bounded(batches, ["text"]):
            texts = batch.column("text").to_pylist()
            told = [k for k, t in enumerate(texts) if known and t and any(map(str.isalpha, t))]
            answer, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if told:
                cut = [windows(texts[k].encode()) for k in told]
                x = np.concatenate(cut)
                weighted = known.probabilities(x, pairs) * np.count_nonzero(x, axis=1)[:, None]
                sums = np.add.reduceat(weighted, np.cumsum([0, *map(len, cut[:-1])]), axis=0)
                sums /= sums.sum(axis=1, keepdims=True)
                for k, row in zip(told, sums):
                    answer[k], score[k] = known.languages[row.argmax()], min(float(row.max()), 1.0)
            rest = [batch.column(c) for c in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(answer, pa.string()), pa.array(score)], names=[*columns, "_lang", "_lang_score"])

    given = docs.select(*dict.fromkeys([*columns, "text"]))
    return given.mapInArrow(work, docs.select(*columns).schema.add("_lang", "string").add("_lang_score", "double"))


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of a key puts its row into the fold that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = held_out(F.col("doc_id"), 4, 2)
    return (identify(docs, train(docs.where(~held)), "doc_id")
            .select("doc_id", held.alias("held_out"), F.col("_lang").alias("lang_pred"), F.col("_lang_score").alias("score")))
