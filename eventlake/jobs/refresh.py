"""Refresh jobs for the event fact, the lookup dimensions, bronze and user profiles.

The fact and dimension refresh jobs first store a stand-in state built from the
rows uploaded before ``cutoff`` (the state a daily run would have found), then
apply the refresh over all rows, append what it inserts and log the count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.stamps import wall_time
from eventlake.jobs import silver as silver_jobs
from eventlake.operators.dedup import earliest_copy
from eventlake.plans import refresh, reports, silver
from eventlake.session import Lake, ensure_checkpoint_dir
from eventlake.sinks.tables import append_table, read_stored, replace_table, table_exists
from eventlake.sources.tables import event_list, raw_events

DEFAULT_CUTOFF = dt.datetime(2026, 9, 15)

RUN_LOG_SCHEMA = "table_name string, mode string, rows_inserted bigint, run_at timestamp"


def log_refresh(spark: SparkSession, lake: Lake, table: str, mode: str, rows: int) -> None:
    """Append one row per refresh run to the lake's refresh log."""
    row = spark.createDataFrame([(table, mode, int(rows), dt.datetime.now(dt.timezone.utc))],
                                RUN_LOG_SCHEMA)
    append_table(row, lake.path("audit", "refresh_runs"))


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage before appending to a table the plan reads from."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _stand_in_fact(spark: SparkSession, tables_dir: str, cutoff: dt.datetime, name: str):
    lake = Lake(spark, tables_dir)
    raw, lst = raw_events(spark, tables_dir), event_list(spark, tables_dir)
    early = raw.where(F.col("server_upload_time") < wall_time(cutoff))
    target_path = lake.path("silver", name)
    target = replace_table(silver.fact_events(early, lst), target_path)
    source = silver.fact_events(raw, lst)
    return lake, target_path, target, source


def _apply(spark, lake, target_path, inserted, mode) -> DataFrame:
    inserted = _materialize(inserted)
    n = inserted.count()
    append_table(inserted, target_path)
    log_refresh(spark, lake, "fact_events", mode, n)
    return inserted


def fact_refresh_merge(spark: SparkSession, tables_dir: str,
                       cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Insert the fact rows whose event id the target lacks; returns the inserted rows."""
    lake, path, target, source = _stand_in_fact(spark, tables_dir, cutoff, "fact_events_merge")
    return _apply(spark, lake, path, refresh.merge_new_rows(source, target), "merge")


def fact_refresh_high_water_mark(spark: SparkSession, tables_dir: str,
                                 cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Insert the fact rows later than the target's latest event time."""
    lake, path, target, source = _stand_in_fact(spark, tables_dir, cutoff, "fact_events_hwm")
    return _apply(spark, lake, path, refresh.later_rows(source, target), "high_water_mark")


def fact_events_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the events that the stored fact lacks and renew the gold view; returns the inserted rows.

    A fact that doesn't exist yet is built from all events. Events without an id
    can't be told from stored ones, so only that first build takes them.
    """
    lake = Lake(spark, tables_dir)
    path = lake.path("silver", "fact_events")
    if not table_exists(spark, path):
        silver_jobs.gold_events(spark, tables_dir)
        return read_stored(spark, path)
    lst = event_list(spark, tables_dir)
    source = silver.fact_events(raw_events(spark, tables_dir).where(F.col("uuid").isNotNull()), lst)
    inserted = _apply(spark, lake, path, refresh.merge_new_rows(source, read_stored(spark, path)), "merge")
    types = replace_table(silver.dim_event_types(lst), lake.path("silver", "dim_event_types"))
    silver_jobs.define_views(spark, tables_dir, read_stored(spark, path), types)
    return inserted


def refresh_loss_report(spark: SparkSession, tables_dir: str,
                        cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rows the merge refresh would insert and the high-water-mark refresh would miss."""
    _, _, target, source = _stand_in_fact(spark, tables_dir, cutoff, "fact_events_loss_check")
    return refresh.refresh_loss(source, target)


def dimension_refresh(spark: SparkSession, tables_dir: str,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Append unseen values to the five lookup dimensions; returns what was appended."""
    lake = Lake(spark, tables_dir)
    raw = raw_events(spark, tables_dir)
    early = raw.where(F.col("server_upload_time") < wall_time(cutoff))
    appended = []
    for dim in refresh.LOOKUP_DIMENSIONS:
        path = lake.path("silver", f"lookup_{dim}")
        existing = replace_table(refresh.lookup_dimension(early, dim), path)
        fresh = _materialize(refresh.new_dimension_values(raw, existing, dim))
        append_table(fresh, path)
        log_refresh(spark, lake, f"lookup_{dim}", "append_new", fresh.count())
        value_col = refresh.LOOKUP_DIMENSIONS[dim][2]
        appended.append(fresh.select(F.lit(dim).alias("dimension"), F.col(value_col).alias("value")))
    out = appended[0]
    for part in appended[1:]:
        out = out.unionByName(part)
    return out


def bronze_uuid_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact bronze to the earliest-received copy of each uuid and store it."""
    lake = Lake(spark, tables_dir)
    raw = raw_events(spark, tables_dir)
    compact = earliest_copy(raw, "uuid", "server_upload_time").select(*raw.columns)
    return replace_table(compact, lake.path("bronze", "events_compacted"))


PROFILE_COLUMNS = ["user_id", "last_seen", "plan", "locale", "platform", "country", "city"]


def upsert_profiles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep, per user, the state from the latest event; older events never win."""
    both = stored.unionByName(incoming)
    order = F.struct(F.col("last_seen").isNotNull(), F.col("last_seen"),
                     F.col("_upload").isNotNull(), F.col("_upload"), F.col("_uuid"))
    cols = [c for c in both.columns if c != "user_id"]
    best = both.groupBy("user_id").agg(F.max_by(F.struct(*cols), order).alias("_p"))
    return best.select("user_id", *[F.col("_p")[c].alias(c) for c in cols])


def user_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each user's latest plan, locale, platform and place into the profile table."""
    lake = Lake(spark, tables_dir)
    path = lake.path("silver", "user_profiles")
    incoming = reports.latest_user_state(raw_events(spark, tables_dir))
    if table_exists(spark, path):
        stored = read_stored(spark, path)
    else:
        stored = spark.createDataFrame([], incoming.schema)
    merged = upsert_profiles(stored.select(*incoming.columns), incoming)
    return replace_table(merged, path).select(*PROFILE_COLUMNS)
