"""The reporting mart: one wide row per event, ready for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.props import parse_doc, parse_texts, prop_string, prop_text
from eventlake.operators.dedup import earliest_copy
from eventlake.plans.reports import identity_stitching
from eventlake.plans.silver import EVENT_PROPERTY_KEYS

COPIED = ["event_time", "app_id", "session_id", "user_id", "device_id", "event_type", "platform", "os_name", "os_version",
          "country", "region", "city"]
PAGE = ["page_path", "page_title", "referring_domain"]
CAMPAIGN = ["initial_utm_source", "initial_utm_medium", "initial_utm_campaign"]
COLUMNS = ["uuid", "event_time", "app_id", "session_id", "person", "user_id", "device_id", "event_type", "events_list_id",
           *PAGE, *CAMPAIGN, "platform", "device_name", "os_name", "os_version", "country", "region", "city"]


def event_mart(raw: DataFrame, event_list: DataFrame) -> DataFrame:
    """Each distinct uuid once, with its person, event type, page, campaign, device and place.

    The copy of an event is the one that compacted bronze keeps. A person is the group of
    devices and users that share events, so what a device did before its user signed in
    counts for the same person. An event without a device or user has none.
    """
    # Properties are read where events are scanned, so that no document is shuffled.
    docs = raw.select("uuid", "server_upload_time", *COPIED, F.coalesce("device_type", "device_family").alias("device_name"),
                      F.xxhash64(*(c for c in raw.columns if c != "uuid")).alias("_tie"),
                      parse_doc("event_properties").alias("_event"), parse_texts("user_properties").alias("_user"))
    keys = {column: key for column, key, _ in EVENT_PROPERTY_KEYS}
    read = docs.select("uuid", "server_upload_time", "_tie", *COPIED, "device_name",
                       *(prop_string("_event", keys[c]).alias(c) for c in PAGE),
                       *(prop_text(F.col("_user"), c).alias(c) for c in CAMPAIGN))
    events = earliest_copy(read, tie="_tie")

    persons = identity_stitching(raw).select(F.col("node_kind").alias("_kind"), F.col("node").alias("_node"),
                                             F.col("component").alias("person"))
    types = (event_list.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("event_type"))
             .agg(F.min("id").alias("events_list_id")))
    return (events.withColumn("_kind", F.when(F.col("device_id").isNotNull(), "device").otherwise("user"))
            .withColumn("_node", F.coalesce("device_id", "user_id"))
            .join(persons, ["_kind", "_node"], "left").join(types, "event_type", "left").select(*COLUMNS))
