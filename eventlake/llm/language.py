"""Language identification by the nearest of several centroids per language.

Texts are TF-IDF vectors of character trigrams. The texts of each language are
clustered, so that a language with several kinds of text has a centroid for
each. A text gets the language of the centroid with the largest cosine, and
counts as rejected where it lies farther from it than nearly all texts that
made that centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.vectors import Terms, inverse_frequency, unit, vectors, weighted
from eventlake.session import ship_package

UNKNOWN = "und"


@dataclass
class Centroids:
    terms: Terms
    idf: np.ndarray
    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray


def clustered(rows: np.ndarray, clusters: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit rows by cosine, and the least cosine accepted for each.

    Starts from rows far from one another, so the result doesn't depend on chance.
    """
    centers = unit(rows.mean(axis=0, keepdims=True))
    while len(centers) < min(clusters, len(rows)):
        centers = np.vstack([centers, rows[np.argmin((rows @ centers.T).max(axis=1))]])
    for _ in range(steps):
        own = np.argmax(rows @ centers.T, axis=1)
        centers = unit(np.vstack([rows[own == i].mean(axis=0) if (own == i).any() else c
                                  for i, c in enumerate(centers)]))
    near = rows @ centers.T
    own = np.argmax(near, axis=1)
    least = [np.quantile(near[own == i, i], 0.005) if (own == i).any() else 1.0 for i in range(len(centers))]
    return centers, np.array(least) * 0.8


def fit(docs: DataFrame, language: str = "lang", text: str = "text", clusters: int = 4,
        sample: int = 1000, terms: Terms = Terms(letters=True)) -> Centroids:
    """Centroids from the documents that have a language.

    Term weights come from all of them. The clusters of a language are fitted on
    about ``sample`` of its documents, drawn by a hash of the text, so each
    language takes as many and one task holds no more.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(language).isNotNull()).select(F.col(language).alias("_lang"), F.col(text).alias("_text"))
    idf = inverse_frequency(known, terms, "_text")
    counts = known.groupBy("_lang").agg(F.count("*").alias("_n"))
    share = F.pmod(F.xxhash64("_text", F.lit(3)), F.lit(1_000_003)) / 1_000_003
    drawn = known.join(F.broadcast(counts), "_lang").where(share < sample / F.col("_n"))  # a row per language

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.vstack([np.frombuffer(v, np.float32) for v in group["vector"]])
        rows = rows[rows.any(axis=1)]
        if not len(rows):
            return pd.DataFrame({"lang": [], "vector": [], "least": []})
        centers, least = clustered(rows, clusters)
        return pd.DataFrame({"lang": group["_lang"].iloc[0], "least": least,
                             "vector": [c.astype(np.float32).tobytes() for c in centers]})

    found = (vectors(drawn, terms, idf, ["_lang"], "_text").groupBy("_lang")
             .applyInPandas(cluster, "lang string, vector binary, least double").toPandas())
    found = found.sort_values(["lang", "least"])
    rows = [np.frombuffer(v, np.float32) for v in found["vector"]]
    return Centroids(terms, idf, list(found["lang"]), np.vstack(rows) if rows else np.zeros((0, len(idf))),
                     found["least"].to_numpy())


def identify(docs: DataFrame, model: Centroids, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, the nearest language, its cosine and whether that is too low to trust.

    ``lang_pred`` is ``und`` with score 0 for a null text, one without a letter,
    and any text if the model knows no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for rows, counts in model.terms.counts(batch.column(0)):
                near = weighted(counts, model.idf) @ model.vectors.T
                near = np.hstack([near, np.full((len(near), 1), -1.0 if len(model.languages) else 0.0)])
                best = np.argmax(near, axis=1)
                score = np.clip(near[np.arange(len(near)), best], 0, 1)
                far = score < np.append(model.least, 1)[best]
                yield pa.RecordBatch.from_arrays(
                    [*(c[rows] for c in batch.columns[1:]), pa.array(names[best], pa.string()),
                     pa.array(score.astype(np.float64)), pa.array(far)], [*keys, "lang_pred", "score", "rejected"])

    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    own = docs.select(F.when(letter, F.col(text)).alias("_text"), *keys, letter.alias("_letter"))
    keys = [*keys, "_letter"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[1:])
    found = own.mapInArrow(nearest, f"{schema}, lang_pred string, score double, rejected boolean")
    return (found.withColumn("lang_pred", F.when(F.col("_letter"), F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(F.col("_letter"), F.col("score")).otherwise(0.0))
            .withColumn("rejected", F.col("rejected") | ~F.col("_letter")).drop("_letter"))
