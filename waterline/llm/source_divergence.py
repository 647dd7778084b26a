"""How much the words of sources differ, and which words set a source apart.

The terms of a language are the words that at least three of its documents hold. Every
source of a language, and the language as a whole, gives each term a share, in
billionths and smoothed by one occurrence. The divergence of a share p from a share q
is (p - q)^2 / q, rounded down; all arithmetic is on whole numbers.

Two reports are made. ``pair``: a source against each other source of its language,
summed over all terms. ``term``: the terms that a source uses more than its language,
by their divergence. The latter needs only the first terms of each source. A term
diverges more the more often the source and the less often the language has it, so a
term can't be among the first k if k others are at least as frequent in the source, at
most as frequent in the language, and earlier in the order of bytes that settles ties.
Each task drops such terms, and what the tasks keep is ranked exactly.

Summing over all terms for each pair of sources doesn't visit each term: a term that
one or both sources lack has one of few shares, so these are counted by share, and only
terms that both have are joined.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline.llm.common import bounded, stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
HELD_COUNTS = 1_000_000
HELD_TERMS = 400_000
_BLOCK = 1024

# What each byte becomes before a text is split at spaces: A to Z in lower case, other ASCII characters but a to z a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters A to Z, in lower case, and of characters beyond ASCII."""
    return (text or "").encode().translate(_LETTERS).split()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences, and documents with a term, per language, source and term, summed as far as memory allows."""
    def rows() -> pa.RecordBatch:
        found = [(*group, term, n, documents[group][term]) for group, counts in occurrences.items() for term, n in counts.items()]
        lang, source, term, n, docs = zip(*found) if found else [[]] * 5
        return pa.record_batch({"lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()),
                                "term": pa.array(term, pa.binary()).cast(pa.string()),
                                "count": pa.array(n, pa.int64()), "docs": pa.array(docs, pa.int64())})

    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    for batch in bounded(batches, ["text"]):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            words = terms(text)
            occurrences[lang, source].update(words)
            documents[lang, source].update(set(words))
        if sum(map(len, occurrences.values())) > HELD_COUNTS:
            yield rows()
            occurrences.clear()
            documents.clear()
    yield rows()


def undominated(own: np.ndarray, overall: np.ndarray, k: int) -> np.ndarray:
    """Which terms fewer than ``k`` earlier ones equal or exceed in ``own`` without exceeding them in ``overall``."""
    order = np.lexsort((overall, own))
    changes = (np.diff(own[order], prepend=-1) != 0) | (np.diff(overall[order], prepend=-1) != 0)
    starts = np.flatnonzero(changes)
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    left = np.sort(order[nth < k])  # of equal counts, the first k
    kept = np.empty(0, np.int64)
    for at in range(0, len(left), _BLOCK):
        block = left[at:at + _BLOCK]
        before = np.append(kept, block)
        beaten = (own[before] >= own[block, None]) & (overall[before] <= overall[block, None]) & (before < block[:, None])
        kept = np.append(kept, block[beaten.sum(axis=1) < k])
    return kept


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """The rows of each language and source that may be among its first ``k`` terms."""
    rows = rows.sort_by([(c, "ascending") for c in ("lang", "source", "term")]).combine_chunks()
    groups = [rows.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
    starts = np.flatnonzero((np.diff(groups[0], prepend=-1) != 0) | (np.diff(groups[1], prepend=-1) != 0))
    own, overall = rows.column("count").to_numpy(), rows.column("lang_count").to_numpy()
    kept = [a + undominated(own[a:b], overall[a:b], k) for a, b in zip(starts, np.append(starts[1:], len(own)))]
    return rows.take(pa.array(np.concatenate(kept) if kept else np.empty(0, np.int64)))


def _keep_first(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > HELD_TERMS:
                held = skyband(pa.Table.from_batches(held), k).to_batches()
                if sum(b.num_rows for b in held) > HELD_TERMS // 2:
                    yield from held
                    held = []
        if held:
            yield from skyband(pa.Table.from_batches(held), k).to_batches()
    return work


def _share(count: Column, total: Column, vocabulary: Column) -> Column:
    """The smoothed share of a term in billionths; decimals keep large counts exact."""
    whole = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return 1 + F.call_function("div", whole, (total + vocabulary).cast("decimal(20,0)")).cast("long")


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Occurrences of the terms kept: (lang, term, source, count, lang_count). See ``divergences`` for ``docs``."""
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    counted = named.mapInArrow(_count, "lang string, source string, term string, count long, docs long")
    whole = Window.partitionBy("lang", "term")
    return (counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .withColumn("lang_count", F.sum("count").over(whole)).withColumn("docs", F.sum("docs").over(whole))
            .where(F.col("docs") >= min_documents).drop("docs"))


def divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Ranked divergences of every source: (lang, source, part, item, value, rank).

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are ignored. NULL
    counts as empty text in all three. In part ``pair`` each other source of the
    language is an item, also if a source has no terms. In part ``term`` the items are
    up to ``top`` terms that the source uses more than its language. The greatest value
    has rank 1; of equal values the item that is earlier in UTF-8. Repeated rows count
    as often as they come. An empty table gives no rows.
    """
    kept = stored(term_counts(docs, min_documents), "term-counts")
    languages = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_distinct("term").alias("vocabulary"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = stored(groups.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
                    .join(languages, "lang", "left").na.fill(0)
                    .withColumn("none", F.when(F.col("vocabulary") > 0, _share(F.lit(0), F.col("total"), F.col("vocabulary")))), "totals")
    shares = (kept.join(totals, ["lang", "source"])
              .withColumn("share", _share(F.col("count"), F.col("total"), F.col("vocabulary")))
              .withColumn("lang_share", _share(F.col("lang_count"), F.col("lang_total"), F.col("vocabulary"))))
    value = F.col("value").desc()
    order = Window.partitionBy("lang", "source").orderBy(value, "item")

    above = shares.where("share > lang_share").select("lang", "source", "term", "count", "lang_count", "share", "lang_share")
    first = (above.mapInArrow(_keep_first(top), above.schema)
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _divergence(F.col("share"), F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return _pairs(shares, totals).withColumn("rank", F.row_number().over(order)).unionByName(first)


def _pairs(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """The divergence of each source from each other one of its language, over all terms."""
    a, b = totals.alias("a"), totals.alias("b")
    sides = F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("item")
    other = (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source"))
    neither = _divergence(F.col("a.none"), F.col("b.none"))
    lacking = a.join(b, other).select(*sides, F.coalesce(F.col("a.vocabulary") * neither, F.lit(0)).alias("value"))

    alike = shares.groupBy("lang", "source", "none", "share").agg(F.count("*").alias("terms"))
    only_a = alike.alias("a").join(b, other).select(*sides, (F.col("terms") * (_divergence(F.col("share"), F.col("b.none")) - neither)).alias("value"))
    only_b = a.join(alike.alias("b"), other).select(*sides, (F.col("terms") * (_divergence(F.col("a.none"), F.col("share")) - neither)).alias("value"))

    held = shares.select("lang", "term", "source", "share", "none")
    both = held.alias("a").join(held.alias("b"), other & (F.col("a.term") == F.col("b.term"))).select(
        *sides, (_divergence(F.col("a.share"), F.col("b.share")) - _divergence(F.col("a.share"), F.col("b.none"))
                 - _divergence(F.col("a.none"), F.col("b.share")) + neither).alias("value"))
    parts = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in (lacking, only_a, only_b, both)]
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return whole.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How all sources of the documents diverge from each other and from their language."""
    return divergences(spark.read.parquet(f"{root}/documents.parquet"))
