"""Fingerprints of documents whose difference can be read back.

A paragraph is cut into short passages at words chosen by their hash, so an edit
changes only the passages it touches. The passages' digests go into an invertible
Bloom lookup table: each digest is added to three cells, which hold a count and a
sum. Subtracting two tables leaves only the passages that differ. A cell with one
of them left reveals its digest; taking that out of its other cells reveals more,
until the tables are empty.

A fingerprint is one table with all digests of its text, large enough to be emptied by
itself. Cells can be added up to those of a smaller table, which suffices for a small
difference. If a difference is too great for that, finer tables are tried; at last each
text's digests are read from its own table and compared. The likeness of two texts
therefore needs nothing but their fingerprints, and is exact however much they differ.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waterline.llm.common import GOLDEN, bounded, mix, word_hashes

CELLS = 96  # of the smallest table; others have twice as many, or four times, and so on
CELLS_PER_DIGEST = 1.4
WORDS_PER_PASSAGE = 4
MAX_ROUNDS = 200
_BITS = np.uint64(48)  # of a digest; a cell's count takes the other 16
_DIGEST = np.uint64((1 << 48) - 1)
_CHECK = np.uint64(0xFFF)


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of each text's passages and the index of the text; a repeated passage gets a digest per occurrence.

    The low bits of a digest are a checksum of the others.
    """
    words, rows, starts_line = word_hashes(texts)
    if not len(words):
        return words, rows
    new = starts_line | np.append(True, (rows[1:] != rows[:-1]) | (words[:-1] % np.uint64(WORDS_PER_PASSAGE) == 0))
    starts = np.flatnonzero(new)
    place = np.arange(len(words)) - np.repeat(starts, np.diff(starts, append=len(words)))
    found, rows = np.add.reduceat(mix(words + place.astype(np.uint64) * GOLDEN), starts), rows[starts]
    own = mix(found + rows.astype(np.uint64) * GOLDEN)
    order = np.argsort(own)
    first = np.append(True, own[order][1:] != own[order][:-1])
    time = np.arange(len(own)) - np.maximum.accumulate(np.where(first, np.arange(len(own)), 0))
    found[order] += time.astype(np.uint64) * GOLDEN
    return signed(mix(found)), rows


def signed(digests: np.ndarray) -> np.ndarray:
    value = digests & _DIGEST & ~_CHECK
    return value | (mix(value) & _CHECK)


def places(digests: np.ndarray, rows: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, one in each third of its text's table."""
    third = cells // 3
    return np.stack([rows * cells + k * third + (mix(digests + np.uint64(k + 1)) % np.uint64(third)).astype(np.int64) for k in range(3)])


def table(digests: np.ndarray, rows: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Every text's cells: the count in the upper 16 bits, the sum in the others, each without its overflow."""
    at = places(digests, rows, size).ravel()
    order = np.argsort(at, kind="stable")
    at, values = at[order], np.tile(digests, 3)[order]
    cells = np.zeros(texts * size, np.uint64)
    if len(at):
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        counts = np.diff(starts, append=len(at)).astype(np.uint64)
        cells[at[starts]] = (counts << _BITS) | (np.add.reduceat(values, starts) & _DIGEST)
    return cells.reshape(texts, size)


def written(digests: np.ndarray, rows: np.ndarray, texts: int) -> list[str]:
    """Each text's table as text: how often its size was doubled, which cells are in use, then those cells.

    A table that can't be emptied is made anew in twice the size. Two passages of a text
    with the same digest would never come apart, so they count as one.
    """
    found = [""] * texts
    _, once = np.unique(mix(digests + rows.astype(np.uint64) * GOLDEN), return_index=True)
    digests, rows = digests[once], rows[once]
    held = np.bincount(rows, minlength=texts)
    doubled = np.ceil(np.log2(np.maximum(held * CELLS_PER_DIGEST / CELLS, 1))).astype(np.int64)
    open_ = held > 0
    while open_.any():
        level = doubled[open_].min()
        group = np.flatnonzero(open_ & (doubled == level))
        index = np.full(texts, -1)
        index[group] = np.arange(len(group))
        own = index[rows] >= 0
        cells = table(digests[own], index[rows[own]], len(group), CELLS << int(level))
        solved = peel(cells, np.zeros_like(cells))[-1]
        for text, row in zip(group[solved], cells[solved]):
            used = row != 0
            found[text] = b64encode(bytes([level]) + np.packbits(used).tobytes() + row[used].tobytes()).decode()
        open_[group[solved]] = False
        doubled[group] += 1
    return found


class Tables:
    """The tables of several fingerprints, read in growing sizes."""

    def __init__(self, fingerprints: list[str]):
        self.full, self.size = [self._read(b64decode(f)) for f in fingerprints], CELLS
        self.held = np.array([int((f >> _BITS).sum()) // 3 for f in self.full], np.int64)

    @staticmethod
    def _read(raw: bytes) -> np.ndarray:
        cells = np.zeros(CELLS << raw[0] if raw else CELLS, np.uint64)
        if raw:
            used = np.unpackbits(np.frombuffer(raw, np.uint8, len(cells) // 8, 1)).astype(bool)
            cells[used] = np.frombuffer(raw, np.uint64, offset=1 + len(cells) // 8)
        return cells

    def next(self, texts: np.ndarray) -> np.ndarray:
        """These texts' tables in the next size, the smallest at first; none may be smaller than that."""
        cells = [self.full[t].reshape(3, -1, self.size // 3) for t in texts]
        self.size *= 2
        return np.stack([(((c >> _BITS).sum(axis=1) << _BITS) | ((c & _DIGEST).sum(axis=1) & _DIGEST)).ravel() for c in cells])

    def has_next(self, texts: np.ndarray) -> np.ndarray:
        return np.array([len(self.full[t]) >= self.size for t in texts], bool)

    def digests(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All digests of these texts, each mixed with its text's place in ``texts``, and that place."""
        sizes, found = np.array([len(self.full[t]) for t in texts]), []
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            cells = np.stack([self.full[t] for t in texts[group]])
            digests, rows, _, _ = peel(cells, np.zeros_like(cells))
            found.append((mix(digests + group[rows].astype(np.uint64) * GOLDEN), group[rows]))
        return tuple(np.concatenate(x) for x in zip(*found))


def peel(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The digests that pairs of tables don't share, the pair and side (1 or -1) of each, and which pairs are solved.

    A mixed cell may pass for a single digest by chance. Taking that out again and
    again never ends, so a table that isn't empty after MAX_ROUNDS counts as stuck.
    """
    size = a.shape[1]
    counts = ((a >> _BITS) - (b >> _BITS)).astype(np.int16).ravel()
    sums = ((a - b) & _DIGEST).ravel()
    found, look, rounds = [], np.flatnonzero(np.abs(counts) == 1), 0
    while len(look) and rounds < MAX_ROUNDS:
        side, rounds = counts[look], rounds + 1
        digests = np.where(side > 0, sums[look], -sums[look] & _DIGEST)
        pure = (signed(digests) == digests) & (places(digests, look // size, size) == look).any(axis=0)
        digests, pairs, side = digests[pure], look[pure] // size, side[pure]
        _, once = np.unique(mix(digests + pairs.astype(np.uint64) * GOLDEN), return_index=True)
        digests, pairs, side = digests[once], pairs[once], side[once]
        found.append((digests, pairs, side))
        at = places(digests, pairs, size)
        for k in at:
            np.subtract.at(counts, k, side)
            np.subtract.at(sums, k, np.where(side > 0, digests, -digests))
        look = np.unique(at)
        sums[look] &= _DIGEST
        look = look[np.abs(counts[look]) == 1]
    solved = ~((counts != 0) | (sums != 0)).reshape(-1, size).any(axis=1)
    empty = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int16))
    digests, pairs, side = (np.concatenate(x) for x in zip(empty, *found))
    _, first, times = np.unique(mix(digests + pairs.astype(np.uint64) * GOLDEN), return_index=True, return_counts=True)
    solved[pairs[first[times > 1]]] = False  # a digest that was put back wasn't one
    return digests, pairs, side, solved


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """The share of passages that pairs of fingerprints have in common, 1 for two texts without words."""
    left, right, open_ = Tables(a), Tables(b), np.arange(len(a))
    total, differ = left.held + right.held, np.zeros(len(a), np.int64)
    apart = [open_[:0]]
    while len(open_):
        _, pairs, _, solved = peel(left.next(open_), right.next(open_))
        differ[open_[solved]] = np.bincount(pairs, minlength=len(open_))[solved]
        open_ = open_[~solved]
        further = left.has_next(open_) & right.has_next(open_)
        apart.append(open_[~further])
        open_ = open_[further]
    texts = np.concatenate(apart)
    if len(texts):
        one, two = left.digests(texts), right.digests(texts)
        _, at, _ = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
        differ[texts] = total[texts] - 2 * np.bincount(one[1][at], minlength=len(texts))
    return np.where(total > 0, 1 - differ / np.maximum(total, 1), 1.0)


def compare(docs: DataFrame, versions: list[str], *columns: str) -> DataFrame:
    """The fingerprint of ``text`` and its likeness to the texts in other columns.

    Returns the named columns, ``fingerprint``, and for each version its fingerprint
    and likeness (0 to 1) as ``<version>_fingerprint`` and ``<version>_likeness``.
    A likeness depends on the two fingerprints alone. Equal texts have equal ones and likeness 1. NULL counts as empty.
    Repeated rows give repeated results; an empty table gives none.
    """
    added = ["fingerprint", *(f"{v}_{what}" for v in versions for what in ("fingerprint", "likeness"))]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, ["text", *versions]):
            n = batch.num_rows
            own = written(*passages(batch.column("text").to_pylist()), n)
            found = [pa.array(own)]
            for version in versions:
                other = written(*passages(batch.column(version).to_pylist()), n)
                found += [pa.array(other), pa.array(likeness(own, other))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *found], [*columns, *added])

    schema = docs.select(*columns).schema
    for name in added:
        schema = schema.add(name, "double" if name.endswith("_likeness") else "string")
    return docs.select(*dict.fromkeys([*columns, "text", *versions])).mapInArrow(work, schema)
