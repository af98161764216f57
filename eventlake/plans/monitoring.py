"""Checks on the warehouse: broken key links, and properties that change their type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.props import parse_doc, value_kind

# Links between silver tables: (child table, child column, parent table, parent column).
KEY_LINKS = [
    ("fact_events", "events_list_id", "dim_event_types", "events_list_id"),
    ("fact_events", "event_properties_id", "event_properties_flat", "event_properties_id"),
    ("fact_events", "user_properties_id", "user_properties_flat", "up_id"),
    ("fact_events", "session_id", "session_dim", "session_id"),
    ("session_dim", "location_id", "event_locations", "location_id"),
    ("session_dim", "device_id", "dim_device", "device_id"),
    ("event_locations", "city_id", "dim_city", "city_id"),
    ("event_locations", "country_id", "dim_country", "country_id"),
    ("event_locations", "region_id", "dim_region", "region_id"),
    ("dim_device", "os_id", "dim_os", "os_id"),
    ("dim_device", "device_type_id", "dim_device_type", "device_type_id"),
    ("dim_device_type", "device_family_id", "dim_device_family", "device_family_id"),
]


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """For each link: child rows, missing, orphaned and repeated keys, and the size of the left join.

    All of it follows from how often each key stands on either side. So keys are counted,
    which collapses busy ones before the shuffle, and no join runs.
    """
    sides = []
    for number, (child, column, parent, parent_column) in enumerate(KEY_LINKS):
        for table, key, is_child in ((child, column, 1), (parent, parent_column, 0)):
            sides.append(tables[table].select(F.lit(number).alias("link"), F.col(key).cast("string").alias("key"),
                                              F.lit(is_child).alias("child"), F.lit(1 - is_child).alias("parent")))
    keys = reduce(DataFrame.unionByName, sides).groupBy("link", "key").agg(F.sum("child").alias("child"),
                                                                          F.sum("parent").alias("parent"))
    known = F.col("key").isNotNull()
    count = lambda value, when=None: F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0))
    matches = F.when(known & (F.col("parent") > 0), F.col("parent")).otherwise(1)
    sums = keys.groupBy("link").agg(
        count(F.col("child")).alias("child_rows"), count(F.col("child"), ~known).alias("null_keys"),
        count(F.col("child"), known & (F.col("parent") == 0)).alias("orphan_rows"),
        count(F.lit(1), known & (F.col("parent") > 1)).cast("bigint").alias("repeated_keys"),
        count(F.col("child") * matches).alias("joined_rows"))
    links = F.array(*(F.struct(F.lit(i).alias("link"), F.lit(c).alias("child_table"), F.lit(k).alias("child_column"),
                               F.lit(p).alias("parent_table")) for i, (c, k, p, _) in enumerate(KEY_LINKS)))
    named = tables["dim_os"].sparkSession.range(1).select(F.inline(links)).join(sums, "link", "left").drop("link")
    return named.fillna(0)


def property_value_drift(raw: DataFrame) -> DataFrame:
    """Per property key and day, the share of each kind of value, and whether the usual kind has changed.

    A day's usual kind is its most frequent one besides null. It is compared with that of
    the last earlier day that has one.
    """
    docs = raw.select(F.to_date("event_time").alias("event_date"), parse_doc("event_properties").alias("_doc"))
    entries = docs.select("event_date", F.explode(F.try_variant_get("_doc", "$", "map<string,variant>"))
                          .alias("prop_key", "_value"))
    day = ["event_date", "prop_key"]
    kinds = entries.groupBy(*day, value_kind("_value").alias("value_kind")).agg(F.count("*").alias("row_count"))
    usual = F.when(F.col("value_kind") != "null", F.struct(-F.col("row_count"), F.col("value_kind")))
    days = kinds.groupBy(*day).agg(F.sum("row_count").alias("_all"), F.min(usual)["value_kind"].alias("main_kind"))
    earlier = Window.partitionBy("prop_key").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("type_changed", F.coalesce(
        F.col("main_kind") != F.last("main_kind", ignorenulls=True).over(earlier), F.lit(False)))
    return kinds.join(days, day).select(*day, "value_kind", "row_count", (F.col("row_count") / F.col("_all")).alias("share"),
                                        "main_kind", "type_changed")
