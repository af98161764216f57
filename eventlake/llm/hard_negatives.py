"""Hard negatives for contrastive training: near vectors that carry another label.

Vectors are compared by the inner product of their components in steps of 1/256.
The scan reads a block of vectors one dimension after another, for each anchor in
the order of its largest components. What the remaining dimensions can still add
to a score lies between bounds known from the block's least and greatest
components, so most rows drop out before all dimensions are read.

Anchors are a query set that is compared with all rows. They go to the tasks in
passes of at most ``ANCHORS_PER_PASS``, so what is sent doesn't grow with the data;
a larger query set takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import ship_package

ANCHORS_PER_PASS = 1 << 16
DIMENSIONS_PER_STEP = 8


def usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Rows (key, vector, label) with a key, a label and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"),
                    F.col(label).cast("long").alias("label")))


def columns(vectors: pa.Array) -> np.ndarray:
    """The vectors in steps of 1/256, one row per dimension; missing last components are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), int(size.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False))
    return np.ascontiguousarray(out.T)


class Block:
    """Some vectors by dimension, with each dimension's range."""

    def __init__(self, batch: pa.RecordBatch):
        self.key, self.label = batch["key"].to_numpy(), batch["label"].to_numpy()
        self.columns = columns(batch["vector"])
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def search(self, anchor: np.ndarray, among: np.ndarray, count: int,
               windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``among`` and their scores, with the ``count`` best of every window (least, greatest score)."""
        n = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:n]), kind="stable")
        weight = anchor[order]
        ends = np.sort([weight * self.least[order], weight * self.most[order]], axis=0)
        # What the dimensions from each one on add at the least and at the most.
        low, high = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in ends)
        score, data = np.zeros(len(among), np.int64), self.columns[:, among]
        for at in range(0, n, DIMENSIONS_PER_STEP):
            step = slice(at, at + DIMENSIONS_PER_STEP)
            score += weight[step] @ data[order[step]]
            rest = min(at + DIMENSIONS_PER_STEP, n)
            keep = self._wanted(score + low[rest], score + high[rest], count, windows)
            if not keep.all():
                among, score = among[keep], score[keep]
                if not len(among):
                    break
                data = data[:, keep]
        return among, score

    @staticmethod
    def _wanted(low: np.ndarray, high: np.ndarray, count: int, windows: np.ndarray) -> np.ndarray:
        """Rows that can still be among the best of a window, from the bounds of their scores."""
        keep = np.zeros(len(low), bool)
        for least, greatest in windows:
            sure = low[(low >= least) & (high <= greatest)]
            if len(sure) >= count:
                least = np.partition(sure, len(sure) - count)[len(sure) - count]
            keep |= (high >= least) & (low <= greatest)
        return keep


def best(key: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` rows with the highest scores; of equal ones, those with the smallest keys."""
    if len(key) > 4 * count:
        near = np.flatnonzero(score >= np.partition(score, len(score) - count)[len(score) - count])
    else:
        near = np.arange(len(key))
    return near[np.lexsort((key[near], -score[near]))[:count]]


def _scan(rows: DataFrame, anchors: pa.Table, windows: list[np.ndarray], same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows (anchor, window, key, score) for every anchor and each of its windows."""
    keys, labels, vectors = anchors["key"].to_numpy(), anchors["label"].to_numpy(), columns(anchors["vector"]).T
    everything = np.array([[np.iinfo(np.int64).min // 2, np.iinfo(np.int64).max // 2]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            block = Block(batch)
            groups = {label: np.flatnonzero((block.label == label) == same_label) for label in np.unique(labels)}
            for i, key in enumerate(keys):
                limits = windows[i] if windows else everything
                among = groups[labels[i]]
                if same_label:
                    among = among[block.key[among] != key]
                if not len(among) or not len(limits):
                    continue
                among, score = block.search(vectors[i], among, count, limits)
                for w, (least, greatest) in enumerate(limits):
                    inside = (score >= least) & (score <= greatest)
                    held = found.get((i, w), (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    k, s = np.append(held[0], block.key[among[inside]]), np.append(held[1], score[inside])
                    top = best(k, s, count)
                    found[i, w] = k[top], s[top]
        if found:
            size = [len(k) for k, _ in found.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([keys[i] for i, _ in found], size), pa.int64()),
                 pa.array(np.repeat([w for _, w in found], size), pa.int32()),
                 pa.array(np.concatenate([k for k, _ in found.values()]), pa.int64()),
                 pa.array(np.concatenate([s for _, s in found.values()]), pa.int64())],
                ["anchor", "window", "key", "score"])

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key")
    return (rows.mapInArrow(scan, "anchor long, window int, key long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor's best rows of the same label, the best rows of other labels that score nearly as high.

    Anchors are the rows that meet ``is_anchor``. A negative scores at least
    ``least_percent`` percent of its positive's score and no more than it. Rows that
    tie are taken by the smaller key. Rows with a null key, label, vector or component,
    or with an infinite component or NaN, take no part. Vectors of different lengths
    are compared as if the shorter ended in zeros. Keys are taken as unique, and
    scores must fit a 64-bit integer.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors, key, vector, label)
    asked = usable(vectors.where(is_anchor), key, vector, label)
    passes = max(1, -(-asked.count() * 5 // (4 * ANCHORS_PER_PASS)))
    results = []
    for number in range(passes):
        anchors = asked.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).toArrow().combine_chunks()
        found = _scan(rows, anchors, [], True, positives).orderBy("anchor", "rank").toArrow()
        score = found["score"].to_numpy()
        # A share of a negative score lies above it, so such a positive has no negatives.
        limits = np.stack([-(-least_percent * score // 100), score], axis=1)
        owner = found["anchor"].to_numpy()
        keys = anchors["key"].to_numpy()
        begin, end = np.searchsorted(owner, keys), np.searchsorted(owner, keys, "right")
        negative = _scan(rows, anchors, [limits[b:e] for b, e in zip(begin, end)], False, negatives)
        positive = vectors.sparkSession.createDataFrame(found.select(["anchor", "rank", "key", "score"]))
        positive = positive.select("anchor", (F.col("rank") - 1).alias("window"), F.col("key").alias("positive_id"),
                                   F.col("score").alias("positive_score"))
        results.append(negative.join(positive, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
