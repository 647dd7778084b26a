"""Documents rearranged so that a model learns to fill a gap between two given parts.

A text is a row of units: runs of the letters A to Z, and every other character
alone. Two cuts between units make a prefix, a middle and a suffix, and the middle
moves to the end, behind markers that tell the parts apart. Where the cuts fall, and
which documents stay as they are, follows from a hash of the document's id alone, so
a repeated run gives the same texts whatever the partitions.

The texts of a batch are cut together, as columns: one list of units per text,
flattened with the index of its text, numbered within the text, given a part by that
number, filtered by part and joined again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline.llm.common import bounded

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
# Of a hundred documents, so many are rearranged, and of a hundred of those so many start with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20

# A unit in UTF-8: a run of letters, another ASCII character, or one longer character.
_UNIT = r"[A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*"
_END = b"\xff"  # a byte that UTF-8 never uses
RESULT = T.StructType([T.StructField("units", T.LongType()), T.StructField("form", T.StringType()),
                       T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                       T.StructField("output", T.StringType())])


def _draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Four random numbers of 32 bits per id; a NULL id counts as an empty one."""
    blocks = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist()]
    return np.frombuffer(b"".join(blocks), ">u4").reshape(-1, 4).astype(np.int64)


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts in a row, and the index of the text that each is from."""
    lists = pc.split_pattern(pc.replace_substring_regex(texts.cast(pa.binary()), _UNIT, b"\\0" + _END), _END)
    units, parents = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(units), 0)
    return units.filter(full), parents.filter(full).to_numpy()


def _joined(units: pa.Array, parents: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen units of each text as one string."""
    ends = np.cumsum(np.bincount(parents[chosen], minlength=texts))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, b"").cast(pa.string())


def rearrange(ids: pa.Array, texts: pa.Array, seed: int = SEED) -> pa.StructArray:
    """Units, form, lengths of prefix and middle, and the new text of each document, as ``RESULT`` names them."""
    texts, draws = pc.fill_null(texts, ""), _draws(ids, seed)
    units, parents = _units(texts)
    counts = np.bincount(parents, minlength=len(texts))
    cuts = np.sort(draws[:, :2] % (counts[:, None] + 1), axis=1)
    ordinal = np.arange(len(units)) - (np.cumsum(counts) - counts)[parents]
    part = (ordinal >= cuts[parents, 0]).astype(np.int8) + (ordinal >= cuts[parents, 1])
    prefix, middle, suffix = (_joined(units, parents, part == k, len(texts)) for k in range(3))

    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = pc.or_(marked, pa.array((counts == 0) | (draws[:, 2] % 100 >= REARRANGED)))
    swapped = pa.array(draws[:, 3] % 100 < SUFFIX_FIRST)
    form = pc.if_else(plain, "plain", pc.if_else(swapped, "spm", "psm"))
    first = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    last = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    output = pc.if_else(plain, texts, pc.if_else(swapped, last, first))
    lengths = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), form, *lengths, output], RESULT.fieldNames())


def with_middle_last(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with a column ``fim``: the number of units, the form, lengths in characters and the new text.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay, but for an earlier
    ``fim``. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text itself, without lengths. Empty texts, NULL among
    them, and texts that hold a marker are plain. Rows with the same id are cut alike,
    a NULL id counting as an empty one. An empty table gives no rows.
    """
    docs = docs.drop("fim")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, ["text"]):
            yield batch.append_column("fim", rearrange(batch.column("doc_id"), batch.column("text"), seed))

    return docs.mapInArrow(work, T.StructType([*docs.schema.fields, T.StructField("fim", RESULT)]))


def restored(output: Column, form: Column) -> Column:
    """The text before it was rearranged."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    fim = with_middle_last(docs).select("doc_id", "fim.*")
    return fim.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
