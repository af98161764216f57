"""What changes in the silver tables when raw events arrive or are erased.

Every silver table is a function of the raw events and the event-type list. Some hold
one row per raw row, others each distinct row once, and the fact takes an event only if
it doesn't hold it yet. The rules here give the rows to add or to replace, so that each
table ends as a full build would leave it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.plans import refresh, silver

# The tables built from raw events, by how their rows follow from them.
PER_EVENT = {"event_properties_flat": silver.event_properties_flat, "user_properties_flat": silver.user_properties_flat}
DISTINCT = {
    "dim_device_family": silver.dim_device_family, "dim_device_type": silver.dim_device_type, "dim_os": silver.dim_os,
    "dim_device": silver.dim_device, "dim_city": silver.dim_city, "dim_country": silver.dim_country,
    "dim_region": silver.dim_region, "event_locations": silver.event_locations, "session_dim": silver.session_dim,
}
TABLES = ["fact_events", "dim_event_types", *PER_EVENT, *DISTINCT]


def model(name: str, raw: DataFrame, event_list: DataFrame) -> DataFrame:
    """The whole table ``name`` built from ``raw`` and ``event_list``."""
    if name == "fact_events":
        return silver.fact_events(raw, event_list)
    if name == "dim_event_types":
        return silver.dim_event_types(event_list)
    return (PER_EVENT | DISTINCT)[name](raw)


def same_row(columns: list[str], other: str = "_") -> Column:
    """Whether all ``columns`` equal those of the same name with the prefix ``other``; null equals null."""
    return reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(other + c)) for c in columns))


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows that (``left_semi``) or don't (``left_anti``) equal one of ``keys`` in its columns."""
    names = keys.columns
    return rows.join(keys.select(*(F.col(c).alias("_" + c) for c in names)), same_row(names), how)


def arrivals(name: str, stored: DataFrame, new_raw: DataFrame, event_list: DataFrame) -> DataFrame:
    """Rows to add to ``stored`` for raw events that it doesn't reflect yet."""
    rows = model(name, new_raw, event_list)
    if name == "fact_events":
        return refresh.merge_new_rows(rows, stored).select(*stored.columns)
    return matching(rows, stored, "left_anti") if name in DISTINCT else rows


def row_keys(name: str, erased_raw: DataFrame) -> DataFrame:
    """Keys of the rows of table ``name`` that erased raw events had a part in."""
    if name == "fact_events":
        return erased_raw.select(F.col("uuid").alias("event_id")).distinct()
    if name in PER_EVENT:
        key = PER_EVENT[name](erased_raw).columns[0]  # the document's key
        return PER_EVENT[name](erased_raw).select(key).distinct()
    return DISTINCT[name](erased_raw)


def source_state(raw: DataFrame, until: Column | None = None) -> DataFrame:
    """One row that tells a set of raw events from another: latest upload, row count and a sum of row hashes."""
    seen = raw if until is None else raw.where(F.col("server_upload_time") <= until)
    digest = F.xxhash64("uuid", "server_upload_time", "user_id", "event_time").cast("decimal(20,0)")
    return seen.agg(F.max("server_upload_time").cast("string").alias("until"), F.count("*").alias("rows"),
                    F.coalesce(F.sum(digest), F.lit(0)).cast("string").alias("digest"))


def list_state(event_list: DataFrame) -> DataFrame:
    """One row that tells an event-type list from another."""
    digest = F.xxhash64("id", "name").cast("decimal(20,0)")
    return event_list.agg(F.count("*").alias("rows"), F.coalesce(F.sum(digest), F.lit(0)).cast("string").alias("digest"))
