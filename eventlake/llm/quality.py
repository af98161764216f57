"""Quality scores by a vote of the nearest labelled documents.

Labelled texts are placed in a latent-semantic space: the leading singular
directions of their TF-IDF vectors. Every document is compared with all of them
by cosine, in blocks, and its nearest neighbours vote with their label, weighted
by similarity. The labelled vectors are a bounded sample and go to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.vectors import Terms, inverse_frequency, unit, vectors, weighted
from eventlake.session import ship_package


@dataclass
class Voters:
    terms: Terms
    idf: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def leading_directions(rows: np.ndarray, size: int) -> np.ndarray:
    """The first right singular vectors of ``rows``, by repeated projection."""
    basis = np.random.Generator(np.random.PCG64(11)).standard_normal((rows.shape[1], size + 16)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, inner = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ inner.T)[:, :size]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text",
        sample: int = 4096, size: int = 96, terms: Terms = Terms()) -> Voters | None:
    """Voters from the labelled documents; None if no label has a text.

    Term weights come from all of ``docs``. About ``sample`` labelled documents
    vote, half of them of each label as far as there are enough; they are drawn
    by a hash of their key.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    counts = {row["_label"]: row["n"] for row in known.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    share = F.pmod(F.xxhash64("_key", F.lit(5)), F.lit(1_000_003)) / 1_000_003
    limit = F.when(F.col("_label") == 1, sample / 2 / counts.get(1, 1)).otherwise(sample / 2 / counts.get(0, 1))
    # At most about ``sample`` rows, so every task can hold them and no text is shuffled.
    drawn = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(known.where(share < limit)), "_key")
    idf = inverse_frequency(docs, terms, text)
    rows = vectors(drawn, terms, idf, ["_key", "_label"], "_text").toArrow().sort_by("_key")
    if not rows.num_rows:
        return None
    matrix = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    directions = leading_directions(matrix, min(size, *matrix.shape))
    return Voters(terms, idf, directions, unit(matrix @ directions), rows["_label"].to_numpy().astype(np.float32))


def vote(near: np.ndarray, labels: np.ndarray, neighbours: int, sharpness: float) -> np.ndarray:
    """Share of label 1 among the nearest voters of each row, weighted by similarity."""
    count = min(neighbours, near.shape[1])
    best = np.argpartition(-near, count - 1, axis=1)[:, :count]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3) ** sharpness
    return (weight * labels[best]).sum(axis=1) / weight.sum(axis=1)


def score(docs: DataFrame, model: Voters | None, keys: list[str], text: str = "text", neighbours: int = 15,
          sharpness: float = 8.0) -> DataFrame:
    """``keys`` and a score from 0 to 1, higher for likelier good texts.

    Null, empty and very short texts have no terms and score 0. Without a model
    every text scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, counts in (model.terms if model else Terms()).counts(batch.column(0)):
                value = np.full(len(counts), 0.5)
                if model:
                    placed = unit(weighted(counts, model.idf) @ model.directions)
                    value = vote(placed @ model.vectors.T, model.labels, neighbours, sharpness)
                    value[~counts.any(axis=1)] = 0
                yield pa.RecordBatch.from_arrays([*(c[rows] for c in batch.columns[1:]),
                                                  pa.array(value.astype(np.float64))], [*keys, "score"])

    own = docs.select(F.col(text).alias("_text"), *keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[1:])
    return own.mapInArrow(votes, f"{schema}, score double")
