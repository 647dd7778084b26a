"""What several text operators share: stored steps, bounded batches and word hashes in numpy.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waterline.session import work_path

BATCH_BYTES = 4 << 20
SPACES = b" \t\n\v\f\r"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread, not the steps before.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(batches: Iterable[pa.RecordBatch], columns: list[str], limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces whose texts take about ``limit`` bytes, of one row at least."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in columns)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit integer over all the others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number for each byte at each place in a word; white space counts as nothing.
_PLACES = mix(np.arange(1, _BLOCK * 256 + 1, dtype=np.uint64) * GOLDEN).reshape(_BLOCK, 256)
_PLACES[:, list(SPACES)] = 0
_PLACES = _PLACES.ravel()
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of every text: its hash, the index of its text, and whether a new line starts with it."""
    blobs = [t.encode() if t else b"" for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(blobs) + b"\n", np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
    place = np.arange(starts[0], len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), np.diff(starts, append=len(data)))
    terms = _PLACES[((place % _BLOCK) << 8) + data[starts[0]:]]
    if place.max() >= _BLOCK:
        terms *= (2 * (place // _BLOCK) + 1).astype(np.uint64)
    hashes = mix(np.add.reduceat(terms, starts - starts[0]))
    rows = np.searchsorted(np.cumsum([len(b) + 1 for b in blobs]), starts - 1, "right")
    lines = np.searchsorted(np.flatnonzero(data == 10), starts)
    return hashes, rows, np.diff(lines, prepend=-1) > 0


def shingles(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the index of the text each is from.

    A text of fewer words has one run, all its words; a text without words has none.
    """
    words, rows, _ = word_hashes(texts)
    if not len(words):
        return words, rows
    counts = np.bincount(rows, minlength=len(texts))
    place = np.arange(len(words)) - (np.cumsum(counts) - counts)[rows]
    left = counts[rows] - place
    total = words.copy()
    for k in range(1, width):
        later = np.zeros_like(words)
        later[:-k or None] = words[k:] * np.uint64(2 * k + 1)
        total += np.where(left > k, mix(later), np.uint64(0))
    first = (left >= width) | ((place == 0) & (counts[rows] < width))
    return mix(total[first]), rows[first]
