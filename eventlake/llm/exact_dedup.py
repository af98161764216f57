"""Exact duplicates by merging sorted runs of text digests in a tree.

Every input partition makes a run: its digests in order, each with the identifier
to keep and the number of copies. Runs then meet in rounds. Each round merges
``fan_in`` neighbouring runs into one, keeping one entry per digest, until one run
is left. A run is spread over many tasks by digest, so no task holds a whole one.
A text with very many copies is reduced at every level, and no task receives more
than ``fan_in`` entries of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import checkpointed, ship_package


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as bytes; null reads as empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for equal neighbours of sorted entries: the first, with the copies of all."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.table(batch.columns, names=batch.schema.names)
        if last is not None:
            rows = pa.concat_tables([last, rows]).combine_chunks()
        new = np.arange(rows.num_rows) == 0
        for name in ("run", "digest", "check"):
            new[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
        first = np.flatnonzero(new)
        sizes = pa.array(np.add.reduceat(rows["group_size"].to_numpy(), first))
        rows = rows.take(pa.array(first)).set_column(rows.schema.get_field_index("group_size"), "group_size", sizes)
        # The next batch may go on with the last entry.
        yield from rows[:-1].to_batches()
        last = rows[-1:]
    if last is not None:
        yield from last.to_batches()


def merge_runs(runs: DataFrame, n_runs: int, keep: str = "max", fan_in: int = 16) -> DataFrame:
    """One entry per digest from ``runs`` (run, digest, check, keep_id, group_size)."""
    best = F.desc_nulls_last if keep == "max" else F.asc_nulls_last
    order = ["run", "digest", "check", best("keep_id")]
    kind = runs.schema["keep_id"].dataType.simpleString()
    schema = f"run int, digest binary, check long, keep_id {kind}, group_size long"
    runs = runs.select("run", "digest", "check", "keep_id", F.col("group_size").cast("long").alias("group_size"))
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merged, schema)
    while True:
        n_runs = -(-n_runs // fan_in)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .repartition("run", "digest").sortWithinPartitions(*order).mapInArrow(_merged, schema))
        if n_runs <= 1:
            return runs.drop("run")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "max",
                 fan_in: int = 16) -> DataFrame:
    """Every row's key, the key that stays of its group, the group's size and the digest.

    Texts are equal when their bytes are; null equals empty text. ``keep`` says
    whether the largest or the smallest key of a group stays. Equal digests are
    verified by an independent hash of the text: texts that differ in it never
    form a group. Rows with equal keys and texts each count as a copy.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = checkpointed(docs.select(F.col(key).alias("key"), text_digest(F.col(text)).alias("digest"),
                                    F.xxhash64(body).alias("check"), F.spark_partition_id().alias("run")))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    runs = rows.withColumnRenamed("key", "keep_id").withColumn("group_size", F.lit(1))
    merged = merge_runs(runs, n_runs, keep, fan_in)
    return (rows.join(merged, ["digest", "check"])
            .select(F.col("key").alias(key), "keep_id", "group_size",
                    F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
