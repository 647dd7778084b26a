"""Near-duplicate documents by SimHash fingerprints, found through a perfect error-correcting code.

A fingerprint has 64 bits: a bit is set if more than half of the document's runs of
four words have it set in their hash. Two documents are linked if their fingerprints
differ in 4 bits or fewer, and linked documents form components.

Candidates come from the binary Golay code, whose 4,096 codewords of 23 bits are spread
so evenly that every word of 23 bits has exactly one within 3 bits of it. A fingerprint
is cut into three segments. If two fingerprints differ in 4 bits or fewer, either one
segment is equal, or two of them differ in a single bit each. Equal segments are keys
themselves. For the rest, each segment is decoded twice: to the nearest codeword and to
all within 4 bits (one or six). A neighbour's nearest codeword is always among the
latter, so two keys of 24 bits per pair of segments, one from each decoding, meet.

Fingerprints that share a key are compared at once inside a task, which writes links
between groups that were still apart, not all pairs. Keys with many fingerprints are
split into blocks, each compared with every other, so a task stays small; the
comparisons, a few operations each, grow with the square of the different fingerprints
under one key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import bounded, stored
from waterline.llm.near_duplicates import components

WORDS = 4
HASH_SEED = 42
DISTANCE = 4
BLOCK = 2000
RUNS_AT_ONCE = 1 << 18

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code
_LENGTH, _CHECK = 23, 11


def _remainders() -> np.ndarray:
    """What each single bit leaves when divided by the generator."""
    left, found = 1, []
    for _ in range(_LENGTH):
        found.append(left)
        left <<= 1
        if left >> _CHECK:
            left ^= _GENERATOR
    return np.array(found, np.int64)


def _errors(remainders: np.ndarray) -> np.ndarray:
    """For each remainder the errors of up to 4 bits that leave it, the smallest first, repeated to fill six places."""
    table = np.full((1 << _CHECK, 6), -1, np.int64)
    for bits in range(5):
        for places in combinations(range(_LENGTH), bits):
            row = table[np.bitwise_xor.reduce(remainders[list(places)], initial=0)]
            row[np.argmax(row < 0)] = sum(1 << p for p in places)
    return np.where(table < 0, table[:, :1], table)


_REMAINDERS = _remainders()
_ERRORS = _errors(_REMAINDERS)


def codewords(segments: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within 4 bits of each segment, six per row, the nearest first."""
    left = np.zeros(len(segments), np.int64)
    for bit, remainder in enumerate(_REMAINDERS):
        left ^= ((segments >> bit) & 1) * remainder
    return (segments[:, None] ^ _ERRORS[left]) >> _CHECK


def keys(fingerprints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint, one row each; a key may be repeated in a row."""
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [codewords(p) for p in parts]
    found = [p[:, None] for p in parts]
    found += [np.hstack([near[i] << 12 | near[j][:, :1], near[i][:, :1] << 12 | near[j]]) for i, j in combinations(range(3), 2)]
    return np.hstack([kind << 24 | block for kind, block in enumerate(found)])


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text; 0 for one without words. Only A to Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(WORDS, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), RUNS_AT_ONCE):
        runs = zip(starts[at:at + RUNS_AT_ONCE].tolist(), ends[at:at + RUNS_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def near_links(buckets: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of near fingerprints in one bucket, enough to connect all that are linked there.

    Equal buckets stand side by side. Each fingerprint is compared with the next one,
    then with the one after it, and so on; pairs already connected are left out.
    """
    root = np.arange(len(buckets))
    found, step, at = [], 1, np.arange(len(buckets))
    while True:
        at = at[at + step < len(buckets)]
        at = at[buckets[at] == buckets[at + step]]
        if not len(at):
            break
        new = at[root[at] != root[at + step]]
        new = new[np.bitwise_count(fingerprints[new] ^ fingerprints[new + step]) <= DISTANCE]
        if len(new):
            found.append((new, new + step))
            while (root[new] != root[new + step]).any():
                a, b = root[new], root[new + step]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
        step += 1
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, ["text"]):
        found = np.array([fingerprint(t) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})


def _spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch.column("fingerprint").to_numpy()
        rows = np.sort(keys(own.view(np.uint64)), axis=1)
        once = np.diff(rows, axis=1, prepend=-1) > 0
        yield pa.record_batch({"key": rows[once].astype(np.int32), "fingerprint": np.repeat(own, once.sum(axis=1))})


def _connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets; rows come sorted by bucket, and a batch's last bucket may go on in the next."""
    buckets, prints = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(stop: int) -> pa.RecordBatch:
        a, b = near_links(buckets[:stop], prints[:stop])
        return pa.record_batch({"a": prints[a], "b": prints[b]})

    for batch in batches:
        buckets = np.append(buckets, batch.column("bucket").to_numpy())
        prints = np.append(prints, batch.column("fingerprint").to_numpy())
        if len(buckets):
            stop = int(np.searchsorted(buckets, buckets[-1]))
            yield links(stop)
            buckets, prints = buckets[stop:], prints[stop:]
    yield links(len(buckets))


def linked(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different fingerprints with ``DISTANCE`` or fewer differing bits.

    Every key goes on to be compared, ``keys`` giving about 35 per fingerprint however
    many there are; only keys with more than ``BLOCK`` fingerprints are repeated, once
    for each other block.
    """
    keyed = fingerprints.select("fingerprint").distinct().mapInArrow(_spread, "key int, fingerprint long")
    large = (keyed.groupBy("key").count().where(F.col("count") > BLOCK)
             .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    own, one = F.pmod(F.xxhash64("fingerprint"), "blocks"), F.array(F.lit(0).cast("long"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != F.col("own"))
    placed = (keyed.join(large, "key", "left").withColumn("own", F.coalesce(own, F.lit(0)))
              .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), one).otherwise(others)))
              .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint"))
    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_connect, "a long, b long")


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """Each row's fingerprint and component: (doc_id, fingerprint, component_id).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``component_id``
    is the smallest doc_id that can be reached over links, the row's own included;
    NULL ids don't count, and a component with no other has a NULL component_id. NULL
    and texts without words have fingerprint 0, which is linked like any other.
    Repeated rows are returned as often as they come. An empty table gives no rows.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, fingerprint long"), "fingerprints")
    labels = components(stored(linked(signed), "links"))
    first = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = first.join(labels, first.fingerprint == labels.node, "left").select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    heads = named.groupBy("label").agg(F.min("first").alias("component_id"))
    return signed.join(named.join(heads, "label"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and component of every document."""
    found = fingerprint_components(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
