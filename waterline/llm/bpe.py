"""Byte-pair encoding that encodes text shared by many documents once.

A rolling hash of the last bytes picks the ends of chunks by content, so equal
passages give equal chunks wherever they stand. Each worker keeps the tokens of
the chunks it has met. A chunk's tokens hold only up to places where
the tokenizer is sure to part words (white space after a visible ASCII
character): what stands between the last such place before a chunk's end and the
first one after it is encoded anew. If a chunk has no such place, the repair
runs on through the next one, until both sides agree. The joined tokens equal
those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from waterline.llm.common import bounded

VOCABULARY = "byte_bpe_50k.json"
CHUNK_BITS = 10
REACH = 16
# How byte-level vocabularies part a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_BYTES = 64 << 20


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places where the rolling hash of the REACH bytes before ends a chunk, about 1,024 bytes apart."""
    if len(data) <= REACH:
        return np.empty(0, np.int64)
    total = data.astype(np.uint32) * np.uint32(0x9E3779B1)
    total ^= total >> np.uint32(15)
    for step in (1, 2, 4, 8):
        total[step:] = total[step:] * np.uint32(2 * step + 1) + total[:-step]
    return np.flatnonzero((total[REACH - 1:-1] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - CHUNK_BITS) == 0) + REACH


def sure_cuts(data: np.ndarray) -> np.ndarray:
    """Places before white space and after a visible ASCII character: no token crosses them."""
    before, after = data[:-1], data[1:]
    return np.flatnonzero(((after == 32) | (after == 10)) & (before > 32) & (before < 127)) + 1


class Encoder:
    """Encodes texts and decodes their tokens, with a store of the chunks it has met."""

    def __init__(self, vocabulary: str):
        import tiktoken
        described = json.loads(vocabulary)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.tokens = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.size = 0

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """For each text its token ids as little-endian unsigned 32-bit integers, and the bytes they decode to."""
        done = []
        for text in texts:
            parts = [self.known.get(p) or self._learn(p) for p in self._pieces((text or "").encode())]
            done.append((b"".join([ids for ids, _ in parts]), b"".join([decoded for _, decoded in parts])))
            if self.size > KEPT_BYTES:
                self.known.clear()
                self.size = 0
        return done

    def _learn(self, piece: bytes) -> tuple[bytes, bytes]:
        ids = self.tokens.encode(piece.decode(), allowed_special="all") if b"<|" in piece else self.tokens.encode_ordinary(piece.decode())
        found = self.known[piece] = array("I", ids).tobytes(), self.tokens.decode_bytes(ids)
        self.size += len(piece) + len(found[0]) + len(found[1]) + 250
        return found

    def _pieces(self, text: bytes) -> list[bytes]:
        """The chunks' sure parts and, between them, the stretches that join them."""
        data = np.frombuffer(text, np.uint8)
        ends, cuts = chunk_ends(data), np.concatenate([[0], sure_cuts(data), [len(data)]])
        after = cuts[np.searchsorted(cuts, ends)]
        before = cuts[np.searchsorted(cuts, ends, "right") - 1]
        return [text[a:b] for a, b in _spans(np.unique(np.concatenate([before, after])), len(text))]


def _spans(cuts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    edges = [0, *(c for c in cuts.tolist() if 0 < c < size), size] if size else []
    return zip(edges, edges[1:])


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else the next from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The tokens of every text: (doc_id, ids binary, decoded string).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` is the text of a tokenizer file, small and of fixed size. NULL
    counts as empty, which has no tokens. Repeated rows give repeated results; an
    empty table gives none.
    """
    return _run(docs, vocabulary, "doc_id long, ids binary, decoded string",
                lambda ids, text: (ids, text.decode("utf-8", "replace")))


def token_digests_of(docs: DataFrame, vocabulary: str) -> DataFrame:
    """As ``encoded``, but with the count and the digests of the tokens instead of the tokens."""
    return _run(docs, vocabulary, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                   hashlib.sha256(text.decode("utf-8", "replace").encode()).hexdigest()))


def _run(docs: DataFrame, vocabulary: str, schema: str, row) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [field.split()[0] for field in schema.split(", ")]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in bounded(batches, ["text"]):
            rows = [row(*found) for found in encoder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))], names)

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, token digest and decoded digest of every document.

    ``tokenizers`` is the folder of the vocabulary file, by default that of the
    environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return token_digests_of(spark.read.parquet(f"{root}/documents.parquet"), file.read())
