"""The nearest other rows of each row, by the distance between their vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline.session import saved

CELL_ROWS = 2000
MAX_CELLS = 20_000
SEARCHED_CELLS = 16
_BLOCK = 1000


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _closest(x: np.ndarray, y: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of the rows of x: where the block starts and the indices of the k closest rows of y."""
    size = (y * y).sum(axis=1)
    for start in range(0, len(x), _BLOCK):
        far = size - 2 * x[start:start + _BLOCK] @ y.T
        yield start, np.argpartition(far, k - 1, axis=1)[:, :k] if k < len(y) else np.tile(np.arange(len(y)), (len(far), 1))


def nearest(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other rows of each row, or all others if there are fewer: (id, rank, other, distance).

    ``rows`` has a unique ``id`` of any type and a ``vector`` of doubles, all of one
    length and without NULLs. The vectors of some rows, chosen by a hash, are the middles
    of cells of about CELL_ROWS rows. A row lies in the cell with the nearest middle and
    is compared with the rows of the SEARCHED_CELLS nearest cells, so the work grows with
    the rows, not with their pairs. Up to that many cells the result is exact; beyond, a
    few neighbours may be missed.

    Rows with equal vectors would fill one cell. So only k + 1 of them take part; the
    others have those as neighbours, at distance 0.
    """
    rows = saved(rows.select("id", "vector"), "vectors")
    first = rows.select("id", "vector", F.row_number().over(Window.partitionBy("vector").orderBy("id")).alias("copy")).where(F.col("copy") <= k + 1)
    first = saved(first, "distinct-vectors")
    total = first.count()
    cells = min(MAX_CELLS, -(-total // CELL_ROWS))
    chosen = first.where("copy = 1").orderBy(F.xxhash64("vector"), "vector").limit(cells).select("vector").collect()
    middles = np.array([r.vector for r in chosen])
    searched, width = min(SEARCHED_CELLS, len(middles)), middles.shape[-1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, found = _matrix(batch.column("vector"), width), []
            for start, at in _closest(x, middles, searched):
                far = ((x[start:start + _BLOCK, None] - middles[at]) ** 2).sum(axis=2)
                found += list(np.take_along_axis(at, np.argsort(far, axis=1, kind="stable"), axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["id", "vector", "cells"])

    def compare(asking: pa.Table, members: pa.Table) -> pa.Table:
        x, y = (_matrix(t.column("vector"), width) if t.num_rows else np.empty((0, width)) for t in (asking, members))
        pairs = [(np.repeat(np.arange(start, start + len(at)), at.shape[1]), at.ravel()) for start, at in _closest(x, y, k + 1)] if len(y) else []
        left, right = (np.concatenate([p[side] for p in pairs] or [np.empty(0, np.int64)]) for side in (0, 1))
        far = np.sqrt(((x[left] - y[right]) ** 2).sum(axis=1))
        return pa.table([asking.column("id").take(pa.array(left)), members.column("id").take(pa.array(right)), pa.array(far)], ["id", "other", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    found = f"id {kind}, other {kind}, distance double"
    if total:
        placed = saved(first.select("id", "vector").mapInArrow(place, f"id {kind}, vector array<double>, cells array<bigint>"), "cells")
        asking = placed.select("id", "vector", F.explode("cells").alias("cell"))
        members = placed.select("id", "vector", F.col("cells")[0].alias("cell"))
        pairs = asking.groupBy("cell").cogroup(members.groupBy("cell")).applyInArrow(compare, found)
    else:
        pairs = rows.sparkSession.createDataFrame([], found)
    others = rows.join(first.select("id"), "id", "left_anti")
    copies = others.join(first.select("vector", F.col("id").alias("other")), "vector").select("id", "other", F.lit(0.0).alias("distance"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return pairs.where("id != other").union(copies).select("id", rank.alias("rank"), "other", "distance").where(F.col("rank") <= k)
