"""Documents packed into training sequences of fixed capacity.

A sequence never holds two documents of one source or of one duplicate cluster.
Rows are dealt out evenly, whatever their source, and packed in blocks
of equal size. Within a block the pieces go in by falling length: the open sequences are kept in the
order of their free room, and the search starts at the tightest one that is large
enough and goes on to the next until one holds neither the piece's source nor its
cluster. Both are bits of a sequence's map, so a test is a single operation.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import stored
from waterline.llm.near_duplicates import digest, duplicate_classes

CAPACITY = 16_384
BLOCK_ROWS = 10_000
SCHEMA = "doc_id long, piece int, start long, length long, sequence long, position long"


def best_fit(lengths: list[int], masks: list[int], capacity: int) -> list[tuple[int, int]]:
    """The (sequence, position) of each piece; pieces whose masks share a bit never meet."""
    room: list[tuple[int, int]] = []
    held: list[int] = []
    placed = [(0, 0)] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(room, (lengths[k], 0))
        while at < len(room) and held[room[at][1]] & masks[k]:
            at += 1
        free, sequence = room.pop(at) if at < len(room) else (capacity, len(held))
        if sequence == len(held):
            held.append(0)
        held[sequence] |= masks[k]
        placed[k] = sequence, capacity - free
        if free > lengths[k]:
            insort(room, (free - lengths[k], sequence))
    return placed


def conflicts(sources: list, clusters: list) -> list[int]:
    """A bit map per row: a bit for its source and one for its cluster, if other rows share them. NULL conflicts with nothing."""
    bits: dict[tuple, int] = {}
    named = [[(kind, v) for kind, v in (("source", s), ("cluster", c)) if v is not None] for s, c in zip(sources, clusters)]
    often = Counter(x for row in named for x in row)
    return [sum(1 << bits.setdefault(x, len(bits)) for x in row if often[x] > 1) for row in named]


def regrouped(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``, the last one with what is left, however they come."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            room = rows - sum(b.num_rows for b in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(b.num_rows for b in held) == rows:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def _pack(capacity: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in regrouped(batches, BLOCK_ROWS):
            masks = conflicts(batch.column("source").to_pylist(), batch.column("cluster").to_pylist())
            placed = best_fit(batch.column("length").to_pylist(), masks, capacity)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length")), pa.array([first + b for b, _ in placed], pa.int64()),
                 pa.array([at for _, at in placed], pa.int64())], ["doc_id", "piece", "start", "length", "sequence", "position"])
            first += 1 + max((b for b, _ in placed), default=0)

    return work


def pack(docs: DataFrame, length: Column, cluster: Column, capacity: int = CAPACITY) -> DataFrame:
    """Where each document goes: doc_id, piece, start, length, sequence, position.

    ``docs`` needs ``doc_id`` and ``source``; other columns are ignored. ``length``
    is in the unit of ``capacity``. A longer document is cut into full pieces and a
    rest, each a row of its own. Empty documents get a piece of length 0; a NULL
    source or cluster conflicts with nothing. Repeated rows are of one cluster and
    so go apart. An empty table gives no rows.
    """
    rows = docs.select("doc_id", "source", F.coalesce(length, F.lit(0)).cast("long").alias("n"), cluster.alias("cluster"))
    last = F.greatest(F.ceil(F.col("n") / capacity) - 1, F.lit(0)).cast("int")
    pieces = (rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
              .withColumn("start", F.col("piece").cast("long") * capacity)
              .select("doc_id", "piece", "start", F.least(F.col("n") - F.col("start"), F.lit(capacity)).alias("length"), "source", "cluster"))
    tasks = min(-(-docs.count() // BLOCK_ROWS), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return pieces.repartition(max(tasks, 1)).mapInArrow(_pack(capacity), SCHEMA)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by their texts' code points; equal texts are a cluster."""
    return pack(docs, F.length("text"), F.xxhash64("text"))


def pack_raw_texts(docs: DataFrame) -> DataFrame:
    """Pack documents that may have near duplicates, by their texts' code points; each class of near duplicates is a cluster."""
    classes = duplicate_classes(docs).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.xxhash64("class_digest").alias("_class")).distinct()
    sized = docs.select("doc_id", "source", F.length("text").alias("_length"), digest(F.col("text")).alias("_own"))
    joined = sized.join(classes, sized.doc_id.eqNullSafe(classes._id) & (sized._own == classes._digest), "left")
    return pack(stored(joined.select("doc_id", "source", "_length", "_class"), "clusters"), F.col("_length"), F.col("_class"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_raw_texts(spark.read.parquet(f"{root}/documents.parquet"))
