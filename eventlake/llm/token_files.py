"""Token ids of a corpus in compact files, in document order.

Ids are packed with Simple-8b: each 64-bit word has a 4-bit selector, which says
how many values the other 60 bits hold and how wide each is. An id too wide for
the common widths is escaped to a word of its own.

A file is a Parquet part with one row per block: the documents of the block,
their numbers of ids, the packed words, and the word at which each run of
``RUN`` ids starts. Runs are packed apart, so that numpy decodes (and encodes) all
runs of a block at once. Parts follow each other in document order, and a
document is never split between blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.textarrays import LOWER, Words, chunks, gathered
from eventlake.session import ship_package

RUN = 256
# How many values a word holds and how many bits each has, by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
TAILS = b".,;:!?#$%&*"
CACHED_WORDS = 1_000_000

FILE_SCHEMA = ("part int, block int, first_id bigint, doc_ids array<bigint>, sizes array<bigint>, "
               "starts array<int>, words binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words of ``ids`` and the first word of each run of ``RUN`` ids."""
    ids = ids.astype(np.uint64)
    wider = {}  # by selector: how many ids before each are too wide; only where some word can use it
    for s in range(len(COUNTS) - 1):
        total = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(ids >= np.uint64(1 << int(WIDTHS[s])), out=total[1:])
        if (total[COUNTS[s]:] == total[:-COUNTS[s]]).any():
            wider[s] = total
    # Each run takes its next word at the same time: the first selector whose values all fit.
    at = np.arange(0, len(ids), RUN)
    end = np.minimum(at + RUN, len(ids))
    chosen = np.full(len(ids), -1, np.int8)
    while len(at):
        selector = np.full(len(at), len(COUNTS) - 1)
        for s in reversed(wider):
            last = at + COUNTS[s]
            fits = last <= end
            fits[fits] = wider[s][last[fits]] == wider[s][at[fits]]
            selector[fits] = s
        chosen[at] = selector
        at = at + COUNTS[selector]
        at, end = at[at < end], end[at < end]
    where = np.flatnonzero(chosen >= 0)
    chosen = chosen[where]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(len(COUNTS)):
        own = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s] if WIDTHS[s] and len(own) else 0):
            words[own] |= ids[where[own] + i] << np.uint64(i * WIDTHS[s])
    return words, np.searchsorted(where, np.arange(0, len(ids), RUN)).astype(np.int32)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of consecutive packed words, such as a block or some of its runs."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    start = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.uint32)
    for s in range(len(COUNTS)):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for i in range(COUNTS[s] if WIDTHS[s] and len(own) else 0):
            out[start[own] + i] = (words[own] >> np.uint64(i * WIDTHS[s])) & mask
    return out


class WordEncoder:
    """Ids of whole texts from a tokenizer that ignores case and never looks across white space.

    Each distinct word goes through the tokenizer once while it is remembered.
    Punctuation after a letter is a word of its own, as it is to the tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[int, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as bytes."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        first = np.cumsum([0, *(len(w) + 1 for w in words)])
        begins = np.array([a for a, _ in found.offsets], np.int64)
        ids = np.array(found.ids, np.uint32)
        bounds = np.searchsorted(begins, first)
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Rows, their ids in a row (``end`` after each text) and the number of ids of each."""
        # Special tokens, such as <|end|>, are known in their own case only.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        for chunk in chunks(texts, None if special else LOWER):
            words = Words(chunk, TAILS)
            distinct, index, which = np.unique(words.hash, return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            keys = distinct.tolist()
            new = np.flatnonzero([k not in self.known for k in keys])
            for low in range(0, len(new), 200):
                own = new[low: low + 200]
                text = [chunk.data[a:b].tobytes().decode("utf-8", "replace")
                        for a, b in zip(words.start[index[own]].tolist(), words.end[index[own]].tolist())]
                self.known.update(zip(distinct[own].tolist(), self._ids(text)))
            found = [self.known[k] for k in keys]
            size = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids = np.frombuffer(b"".join(found), np.uint32)
            ids = ids[gathered((np.cumsum(size) - size)[which], size[which])]
            sizes = np.bincount(words.doc, weights=size[which], minlength=chunk.size).astype(np.int64)
            yield chunk.rows, np.insert(ids, np.cumsum(sizes), end), sizes + 1


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    return WordEncoder(path)


def write(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 1) -> None:
    """Encode all texts and write them to ``path`` in ascending order of an integer ``key``.

    ``tokenizer`` is a tokenizer file that every executor can read; ``end`` is
    the id put after each text. Null texts count as empty.
    """
    ship_package(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, number = shared_encoder(tokenizer), 0, 0
        for batch in batches:
            for rows, ids, sizes in encoder.encode(batch.column(2), end):
                words, starts = pack(ids)
                yield pa.RecordBatch.from_pylist([{
                    "part": batch.column(0)[0].as_py(), "block": number, "first_id": first,
                    "doc_ids": batch.column(1)[rows].to_numpy(), "sizes": sizes, "starts": starts,
                    "words": words.astype("<u8").tobytes()}], schema=_arrow_schema())
                first, number = first + len(ids), number + 1

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    (ordered.select(F.spark_partition_id().alias("part"), "key", "text").mapInArrow(blocks, FILE_SCHEMA)
     .write.mode("overwrite").parquet(path))


def _arrow_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                      ("starts", pa.list_(pa.int32())), ("words", pa.binary())])


def read(spark: SparkSession, path: str) -> DataFrame:
    """The blocks at ``path`` with ``start``, the number of ids before each block."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row per file, so it is small enough for every task.
    return files.join(F.broadcast(parts), "part").withColumn("start", F.col("first_id") + F.col("_before")).drop("_before")


def document_spans(blocks: DataFrame) -> DataFrame:
    """Where each document's ids start, how many there are, and the checksum of the decoded ids."""
    ship_package(blocks.sparkSession)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, sizes, words in zip(*batch.columns):
                ids = unpack(np.frombuffer(words.as_buffer(), "<u8")).astype("<u4")
                sizes = sizes.values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(start.as_py() + bounds[:-1]), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("start", "doc_ids", "sizes", "words")
            .mapInArrow(spans, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
