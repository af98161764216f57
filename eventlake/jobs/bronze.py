"""Bronze loads of staged Parquet feeds.

A load lists the feed's files, skips those already recorded as loaded, reads
the footers of the rest in a distributed pass, and loads each group of files
sharing a layout with that layout, aligned to the bronze schema by column
name. The bronze schema is taken once from one sample file and stored with the
(initially empty) table. Each load writes its rows as one batch partition whose
name is derived from the set of files it loads, so a run that stops before
recording its files is simply redone by the next run, replacing its own
partial output; recorded files are never loaded again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.plans.bronze import REJECTED_VALUES, align_to_schema
from eventlake.session import Lake
from eventlake.sinks.tables import folder_exists, replace_table
from eventlake.sources.stage import parquet_footers, schema_report, source_path, stage_listing
from eventlake.sources.tables import FEEDS, table_path

BATCH_COLUMN = "_load_batch"
# Bookkeeping columns stored with bronze rows and hidden from readers.
SOURCE_FILE = "_source_file"
HIDDEN = (BATCH_COLUMN, SOURCE_FILE, REJECTED_VALUES)
LOADED_SCHEMA = "path string, batch string, rows_loaded bigint, loaded_at timestamp"
REJECTED_SCHEMA = "path string, batch string, reason string, rows bigint"
NOT_READABLE = "rows_not_readable"


class FeedLoad:
    """Load state of one feed: its bronze table and its file logs."""

    def __init__(self, lake: Lake, feed: str):
        self.lake = lake
        self.feed = feed
        self.table = lake.path("bronze", feed)
        self.schema_table = lake.path("bronze_loads", f"{feed}_schema")
        self.loaded_log = lake.path("bronze_loads", f"{feed}_loaded_files")
        self.rejected_log = lake.path("bronze_loads", f"{feed}_rejected_files")

    def initialized(self, spark: SparkSession) -> bool:
        return folder_exists(spark, self.schema_table)

    def schema(self, spark: SparkSession) -> T.StructType:
        """The bronze schema, fixed when the table was created."""
        return spark.read.parquet(self.schema_table).schema

    def stored(self, spark: SparkSession) -> DataFrame:
        """Bronze rows with their bookkeeping columns."""
        full = T.StructType(self.schema(spark).fields + [
            T.StructField(SOURCE_FILE, T.StringType()),
            T.StructField(REJECTED_VALUES, T.LongType()),
            T.StructField(BATCH_COLUMN, T.StringType())])
        try:
            return spark.read.schema(full).parquet(self.table)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], full)
            raise

    def bronze(self, spark: SparkSession) -> DataFrame:
        """The rows of all files that were read whole."""
        rows = self.stored(spark)
        if folder_exists(spark, self.rejected_log):
            partly = (spark.read.parquet(self.rejected_log).where(F.col("reason") == NOT_READABLE)
                      .select(F.col("path").alias(SOURCE_FILE), F.col("batch").alias(BATCH_COLUMN)))
            rows = rows.join(partly, [SOURCE_FILE, BATCH_COLUMN], "left_anti")
        return rows.drop(*HIDDEN)

    def rejected(self, spark: SparkSession) -> int:
        """Rows and values not loaded so far; an unreadable file counts as one until it is repaired."""
        if not folder_exists(spark, self.rejected_log):
            return 0
        log = spark.read.parquet(self.rejected_log)
        values = F.col("reason") == "values_not_convertible"
        failed = log.where(~values).dropDuplicates(["path"])
        if folder_exists(spark, self.loaded_log):
            failed = failed.join(spark.read.parquet(self.loaded_log).select("path"), "path", "left_anti")
        standing = log.where(values).unionByName(failed)
        return standing.agg(F.sum(F.coalesce("rows", F.lit(1)))).first()[0] or 0


def ensure_bronze_table(spark: SparkSession, load: FeedLoad, files: DataFrame) -> None:
    """Fix the bronze schema from one sample file (the first by path), once.

    The schema is kept as an empty table of its own, so the bronze table can be
    read with it before any file has been loaded.
    """
    if load.initialized(spark):
        return
    sample = files.orderBy("path").select("path").first()
    if sample is None:
        return
    schema = spark.read.parquet(sample.path).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(load.schema_table)


def _write_log(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """Store a load's log rows under its batch, replacing an earlier attempt of it."""
    if rows:
        (spark.createDataFrame(rows, schema).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def load_feed(spark: SparkSession, lake: Lake, feed: str, prefix: str,
              pattern: str = "*.parquet") -> dict:
    """Load new files of one feed into its bronze table; returns load counts.

    ``prefix`` is a file or a folder, read with all folders in it.

    Every output of a load (bronze rows, rejected-file log, loaded-file log) is
    stored under the load's batch id, derived from its set of new files, and
    written with dynamic partition overwrite; a load that stops midway is
    redone whole by the next run, and recorded files are never loaded again.
    """
    load = FeedLoad(lake, feed)
    files = stage_listing(spark, prefix, pattern).where(F.col("path").endswith(".parquet"))
    ensure_bronze_table(spark, load, files)
    if not load.initialized(spark):
        return {"feed": feed, "rows_loaded": 0, "rows_rejected": 0}
    target = load.schema(spark)

    if folder_exists(spark, load.loaded_log):
        files = files.join(spark.read.parquet(load.loaded_log).select("path"), "path", "left_anti")
    if files.limit(1).count() == 0:
        return {"feed": feed, "rows_loaded": 0, "rows_rejected": 0}
    footers = parquet_footers(files).cache()
    # File paths grouped by layout: metadata only, a handful of layouts.
    groups = (footers.where(F.col("error").isNull()).groupBy("schema_json")
              .agg(F.sort_array(F.collect_list("path")).alias("paths"))
              .collect())
    unopened = {r.path: r.error for r in footers.where(F.col("error").isNotNull()).collect()}
    expected = {r.path: r.num_rows for r in footers.where(F.col("error").isNull())
                .select("path", "num_rows").collect()}
    footers.unpersist()
    batch = hashlib.sha1("\n".join(sorted([*expected, *unopened])).encode("utf-8")).hexdigest()[:16]

    # A file whose data pages cannot be read is skipped here and reported below.
    reader = lambda: spark.read.option("ignoreCorruptFiles", "true")
    parts = [reader().parquet(*g.paths) for g in groups]
    if unopened:
        # Some stores open for Spark's reader only, so it tries the files that gave no footer.
        parts.append(reader().schema(target).parquet(*unopened))
    aligned = [align_to_schema(raw, target).withColumn(SOURCE_FILE, source_path()) for raw in parts]
    (reduce(DataFrame.unionByName, aligned).withColumn(BATCH_COLUMN, F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(load.table))
    # Per-file accounting from the stored batch: two narrow columns only.
    stored = {r[SOURCE_FILE]: r for r in load.stored(spark).where(F.col(BATCH_COLUMN) == batch).groupBy(SOURCE_FILE)
              .agg(F.count("*").alias("rows"), F.sum(REJECTED_VALUES).alias("bad")).collect()}
    loaded_rows = {path: r["rows"] for path, r in stored.items()}
    unreadable = {path: error for path, error in unopened.items() if path not in stored}
    short = {path: n for path, n in expected.items() if loaded_rows.get(path, 0) < n}
    whole = [path for path in [*expected, *unopened] if path not in short and path not in unreadable]
    bad_values = {path: stored[path]["bad"] for path in whole if path in stored and stored[path]["bad"]}

    rejects = [(path, batch, f"unreadable: {error}", None) for path, error in unreadable.items()]
    rejects += [(path, batch, "values_not_convertible", n) for path, n in bad_values.items()]
    rejects += [(path, batch, NOT_READABLE, n) for path, n in short.items()]
    _write_log(spark, rejects, REJECTED_SCHEMA, load.rejected_log)
    # Only whole files are recorded. The others are tried again by the next run, as they may have been repaired.
    now = dt.datetime.now(dt.timezone.utc)
    _write_log(spark, [(path, batch, loaded_rows.get(path, 0), now) for path in whole], LOADED_SCHEMA, load.loaded_log)
    return {"feed": feed, "rows_loaded": sum(loaded_rows.get(path, 0) for path in whole),
            "rows_rejected": sum(bad_values.values()) + len(unreadable) + sum(short.values())}


def bronze_events_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged event feed into bronze and return the bronze table."""
    lake = Lake(spark, tables_dir)
    load_feed(spark, lake, "events", table_path(tables_dir, FEEDS["events"]))
    return FeedLoad(lake, "events").bronze(spark)


FEED_COUNTS_SCHEMA = "feed string, rows_loaded bigint, rows_rejected bigint"


def bronze_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all six vendor feeds; one row per feed with its bronze row count and
    the rows or values reported as not loadable (over all loads so far).

    The feeds are independent, so their loads run as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    lake = Lake(spark, tables_dir)

    def load_and_count(feed: str, table: str) -> tuple:
        load_feed(spark, lake, feed, table_path(tables_dir, table))
        load = FeedLoad(lake, feed)
        rows = load.bronze(spark).count()
        return feed, rows, load.rejected(spark)

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        futures = [pool.submit(load_and_count, feed, table) for feed, table in FEEDS.items()]
        out = [f.result() for f in futures]
    return spark.createDataFrame(out, FEED_COUNTS_SCHEMA)


def schema_inference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the staged event file and create the empty bronze table from it."""
    lake = Lake(spark, tables_dir)
    sample = f"{tables_dir.rstrip('/')}/{FEEDS['events']}.parquet"
    report = schema_report(spark, sample)
    schema = spark.read.parquet(sample).schema
    replace_table(spark.createDataFrame([], schema), lake.path("bronze", "events_template"))
    return report


def stage_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files under the staging prefix with sizes and modification times."""
    return stage_listing(spark, tables_dir)


def feed_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """Up to ``rows`` rows of the raw event feed, for a quick look."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{FEEDS['events']}.parquet").limit(rows)
