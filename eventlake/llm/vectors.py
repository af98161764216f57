"""Documents as TF-IDF vectors of hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.textarrays import Words, chunks
from eventlake.session import ship_package

BLOCK_DOCS = 512
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


@dataclass(frozen=True)
class Terms:
    """What counts as a term: character runs of one length, hashed to ``2**bits`` numbers.

    ``letters`` reads A to Z in lower case and other ASCII characters as spaces.
    One more term, the last, is a word said three times in a row.
    """

    order: int = 3
    bits: int = 12
    letters: bool = False

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def counts(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Term counts of the texts, a block of rows at a time; null texts have none."""
        size = self.size
        for chunk in chunks(texts, LETTERS if self.letters else None):
            first, doc = chunk.char_grams(self.order)
            at = chunk.characters
            value = chunk.span_hash(at[first], at[first + self.order]) * np.uint64(0x9FB21C651E98DF25)
            slot = (value >> np.uint64(64 - self.bits)).astype(np.int64) + doc * size
            words = Words(chunk)
            same = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
            again = np.bincount(words.doc[2:][same[1:] & same[:-1]], minlength=chunk.size)
            for low in range(0, chunk.size, BLOCK_DOCS):
                high = min(low + BLOCK_DOCS, chunk.size)
                own = slot[np.searchsorted(doc, low): np.searchsorted(doc, high)] - low * size
                counts = np.bincount(own, minlength=(high - low) * size).reshape(-1, size)
                counts[:, -1] = again[low:high]
                yield slice(chunk.rows.start + low, chunk.rows.start + high), counts.astype(np.float32)


def inverse_frequency(docs: DataFrame, terms: Terms, text: str = "text") -> np.ndarray:
    """Weight of each term by how few of all documents have it."""
    ship_package(docs.sparkSession)
    size = terms.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            for _, counts in terms.counts(batch.column(0)):
                found[:size] += (counts > 0).sum(axis=0)
                found[size] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(found)], ["term", "n"])

    rows = (docs.select(text).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    found = np.zeros(size + 1)
    found[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return np.log((1 + found[size]) / (0.5 + found[:size])).astype(np.float32)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1; rows without terms stay zero."""
    return unit(np.log1p(counts) * idf)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def vectors(docs: DataFrame, terms: Terms, idf: np.ndarray, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the TF-IDF vector of each document, as float32 bytes."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, counts in terms.counts(batch.column(0)):
                values = [row.tobytes() for row in weighted(counts, idf)]
                yield pa.RecordBatch.from_arrays([*(c[rows] for c in batch.columns[1:]), pa.array(values, pa.binary())],
                                                 [*keys, "vector"])

    own = docs.select(F.col(text).alias("_text"), *keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[1:])
    return own.mapInArrow(make, f"{schema}, vector binary")
