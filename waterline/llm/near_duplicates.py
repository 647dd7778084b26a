"""Near-duplicate documents by weighted MinHash signatures of their word runs.

A document is the multiset of its runs of five words. Two documents are linked
if the multisets overlap by 0.8 or more (sum of the smaller counts over sum of
the larger ones), and the linked documents form classes.

The signature is a BagMinHash. Each run owns a Poisson process over its weight
axis, cut at 0, 1, 2, 4, 8, ... into stretches with processes of their own, so
a count c needs about log2(c) of them. A point of a process has a time, a
register and a whole weight; it counts for all documents that hold the run that
often, and a register keeps the earliest time it sees. Two registers agree with
a probability equal to the overlap. Points come in the order of time and stop
as soon as they can't improve any register.

Bands of registers name the candidates. Every candidate is compared with one
leader of its bucket. Buckets whose other texts are then still in different classes
are cut into blocks of bounded size, and a task compares the texts of two blocks at
once, so that no link between classes is lost and no pairs are written, only the
classes that join. The arithmetic of this second comparison grows with the square of a
large group whose texts are alike but overlap by less than the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import BATCH_BYTES, GOLDEN, bounded, mix, shingles, stored

WORDS = 5
SIMILARITY = 0.8
BANDS = 30
ROWS = 6
BLOCK_TEXTS = 1000
CELLS = 1 << 22


def weighted_runs(texts: list[str | None], width: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different word runs of each text: hash, index of the text, count."""
    hashes, rows = shingles(texts, width)
    order, starts = _groups(hashes, rows)
    return hashes[order[starts]], rows[order[starts]], np.diff(starts, append=len(hashes))


def _groups(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes of a text side by side, and where each group starts."""
    own = mix(hashes + rows.astype(np.uint64) * GOLDEN)
    order = np.argsort(own)
    own = own[order]
    return order, np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])


def signatures(texts: list[str | None], registers: int, width: int = WORDS) -> np.ndarray:
    """One row of register times per text; infinite for a text without words."""
    hashes, rows, counts = weighted_runs(texts, width)
    best = np.full(len(texts) * registers, np.inf)
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    span = np.maximum(below, 1)
    seed, row, room = mix(hashes[element] + level.astype(np.uint64) * GOLDEN), rows[element], counts[element] - below
    time, done, size = np.zeros(len(element)), 0, 1
    while len(time):
        draws = mix(seed[:, None] + np.arange(done + 1, done + size + 1, dtype=np.uint64) * GOLDEN)
        waits = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / span[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        other = mix(draws + GOLDEN)
        weight = ((other >> np.uint64(32)) * span[:, None].astype(np.uint64)) >> np.uint64(32)
        counted = weight.astype(np.int64) < room[:, None]
        slot = row[:, None] * registers + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, slot[counted], times[counted])
        time = times[:, -1]
        on = time < best.reshape(-1, registers).max(axis=1)[row]
        seed, row, room, span, time = seed[on], row[on], room[on], span[on], time[on]
        done, size = done + size, min(2 * size, 64)
    return best.reshape(-1, registers)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per text and band."""
    bits = np.ascontiguousarray(signature).view(np.uint64)
    places = np.arange(1, bits.shape[1] + 1, dtype=np.uint64) * GOLDEN
    return mix(mix(bits + places).reshape(len(bits), bands, -1).sum(axis=2)).view(np.int64)


def overlaps(left: list[str], right: list[str], width: int = WORDS) -> np.ndarray:
    """The exact multiset overlap of each pair of texts, 0 to 1."""
    (a, ra), (b, rb) = shingles(left, width), shingles(right, width)
    hashes, rows = np.concatenate([a, b]), np.concatenate([ra, rb])
    if not len(hashes):
        return np.zeros(len(left))
    ours = np.arange(len(hashes)) < len(a)
    order, starts = _groups(hashes, rows)
    rows, n = rows[order], np.add.reduceat(ours[order].astype(np.int64), starts)
    m = np.diff(starts, append=len(hashes)) - n
    total = np.bincount(rows[starts], np.maximum(n, m), len(left))
    return np.bincount(rows[starts], np.minimum(n, m), len(left)) / np.maximum(total, 1)


def mutual_overlaps(texts: list[str], width: int = WORDS) -> np.ndarray:
    """The exact multiset overlap of each text with each other one, as a square matrix."""
    hashes, rows = shingles(texts, width)
    order, starts = _groups(hashes, rows)
    nth = np.arange(len(hashes)) - np.repeat(starts, np.diff(starts, append=len(hashes)))
    rows = rows[order]
    _, run, texts_with = np.unique(mix(hashes[order] + nth.astype(np.uint64) * GOLDEN), return_inverse=True, return_counts=True)
    shared = texts_with > 1
    column, row = (np.cumsum(shared) - 1)[run[shared[run]]], rows[shared[run]]
    order, columns = np.argsort(column), int(shared.sum())
    column, row = column[order], row[order]
    step = min(columns, max(CELLS // max(len(texts), 1), 1))
    common = np.zeros((len(texts), len(texts)))
    for first in range(0, columns, max(step, 1)):
        start, stop = np.searchsorted(column, [first, first + step])
        held = np.zeros((len(texts), step), np.float32)
        held[row[start:stop], column[start:stop] - first] = 1
        common += held @ held.T
    sizes = np.bincount(rows, minlength=len(texts))
    np.fill_diagonal(common, sizes)  # runs that no other text has were left out
    return common / np.maximum(sizes[:, None] + sizes - common, 1)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ["text"]):
        signature = signatures(batch.column("text").to_pylist(), BANDS * ROWS)
        keys = band_keys(signature, BANDS)
        full = np.isfinite(signature[:, 0])
        ends = np.append(0, np.cumsum(full * BANDS)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel()))
        yield batch.select(["doc_id", "digest", "size"]).append_column("bands", lists)


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ["text_a", "text_b"]):
        near = overlaps(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()) >= SIMILARITY
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _join_classes(block: pa.Table) -> pa.Table:
    """Links (a, b) between the labels of classes that near texts of the block connect, one per class at most."""
    labels = block.column("label").combine_chunks().dictionary_encode()
    own = labels.indices.to_numpy()
    near = (mutual_overlaps(block.column("text").to_pylist()) >= SIMILARITY) | (own[:, None] == own)
    root, before = own, None
    while before is None or (root != before).any():
        root, before = np.where(near, root, len(own)).min(axis=1), root
    joined, at = np.unique(own, return_index=True)
    moved = root[at] != joined
    return pa.table({"a": labels.dictionary.take(pa.array(joined[moved])), "b": labels.dictionary.take(pa.array(root[at][moved]))})


def components(links: DataFrame) -> DataFrame:
    """Label each node of the links (a, b) with the smallest node it is connected to: (node, label).

    Every round hangs the neighbours of a node under the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left.
    """
    stars, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"), None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = stored(smaller.select("e.a", "e.b").where("a != b").distinct(), "links")
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).union(stars.select("b", "b")).distinct()
        before = state


def digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Each row's near-duplicate class: (doc_id, digest, class_id, class_digest).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Equal
    texts share a class. ``class_id`` is the smallest doc_id of the class (NULL
    ids count as larger than all others) and ``class_digest`` the digest of its
    text. NULL and texts without words are near nothing: each row is its own
    class. An empty table gives no rows.
    """
    texts = docs.select("doc_id", digest(F.col("text")).alias("digest"), F.octet_length("text").alias("size"), "text")
    signed = stored(texts.mapInArrow(_sign, "doc_id long, digest binary, size int, bands array<long>"), "signatures")
    nodes = stored(signed.where(F.size("bands") > 0).groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bands").alias("bands")), "texts")

    members = nodes.select("digest", "size", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(F.min("digest").alias("leader"), F.max("digest").alias("last")).where("leader != last").drop("last")
    members = stored(members.join(buckets, "key"), "buckets")
    led = members.where("digest != leader").select(F.col("leader").alias("a"), F.col("digest").alias("b")).distinct()

    wanted = members.select("digest").distinct().join(nodes.select("digest", "doc_id"), "digest")
    held = stored(texts.join(wanted, (texts.digest == wanted.digest) & texts.doc_id.eqNullSafe(wanted.doc_id), "left_semi")
                  .dropDuplicates(["doc_id", "digest"]).select("digest", "text"), "candidates")
    links = stored(_near(led, held), "links")
    labels = components(links)

    others = members.where("digest != leader").join(labels, F.col("digest") == F.col("node"), "left").select("key", "digest", "size", F.coalesce("label", "digest").alias("label"))
    more = stored(_blocks(others).join(held, "digest").select("key", "low", "high", "label", "text")
                  .groupBy("key", "low", "high").applyInArrow(_join_classes, "a binary, b binary"), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    named = nodes.select("digest", "doc_id").join(labels, nodes.digest == labels.node, "left").select("digest", "doc_id", F.coalesce("label", "digest").alias("label"))
    heads = named.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")).alias("head"))
    classes = named.join(heads, "label").select("digest", F.col("head.doc_id").alias("class_id"), F.col("head.digest").alias("class_digest"))
    return (signed.select("doc_id", "digest").join(classes, "digest", "left")
            .select("doc_id", "digest", F.when(F.col("class_digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("class_digest", "digest").alias("class_digest")))


def _blocks(members: DataFrame) -> DataFrame:
    """Texts of the buckets (key) that hold several classes, each text once for every two blocks it takes part in.

    Buckets with the same texts count once. A bucket has as many blocks as keep each
    near ``BLOCK_TEXTS`` texts and ``BATCH_BYTES`` bytes; any two of its texts meet in
    some pair (low, high) of blocks.
    """
    buckets = (members.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("texts"),
                                          F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("digest")).alias("set"))
               .where("least != most").groupBy("set", "texts", "bytes").agg(F.min("key").alias("key"))
               .select("key", F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BATCH_BYTES)).alias("blocks")))
    own = members.join(buckets, "key").withColumn("own", F.pmod(F.xxhash64("digest"), "blocks"))
    partners = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1))
    return (own.withColumn("other", F.explode(partners))
            .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "digest", "label"))


def _near(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of digests whose texts overlap enough."""
    left = held.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
    right = held.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a binary, b binary")


def one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class the row with the smallest doc_id stays.

    Rows without words all stay. Of rows that repeat id and text, one stays.
    """
    classes = duplicate_classes(docs)
    heads = classes.where((F.col("digest") == F.col("class_digest")) & F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "digest").distinct()
    keyed = docs.withColumn("_digest", digest(F.col("text")))
    kept = keyed.join(heads, keyed.doc_id.eqNullSafe(heads.doc_id) & (keyed._digest == heads.digest), "left_semi")
    return kept.dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "class_id")
