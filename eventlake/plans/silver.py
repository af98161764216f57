"""Silver and gold models: the event fact, its dimensions and the gold views.

Every model is a pure ``DataFrame -> DataFrame`` function over bronze raw events
(and the event-type list), so Catalyst sees one declarative plan per table:
columns are pruned at the scan, DISTINCT models aggregate map-side before the
shuffle, and the lookup join against the event-type list is broadcast when the
list is provably small.

Surrogate keys come from :func:`eventlake.functions.keys.hash_key`; see that
module for the encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.keys import hash_key, md5_digest
from eventlake.functions.props import parse_doc, parse_texts, prop_integer, prop_string, prop_text

# Event-property keys flattened into columns, as (column, JSON key, kind).
EVENT_PROPERTY_KEYS = [
    ("page_url", "[Tracker] Page URL", "string"),
    ("referrer", "referrer", "string"),
    ("page_counter", "[Tracker] Page Counter", "integer"),
    ("page_domain", "[Tracker] Page Domain", "string"),
    ("page_path", "[Tracker] Page Path", "string"),
    ("page_title", "[Tracker] Page Title", "string"),
    ("page_location", "[Tracker] Page Location", "string"),
    ("referring_domain", "referring_domain", "string"),
    ("element_text", "[Tracker] Element Text", "string"),
    ("video_url", "video_url", "string"),
]

# User-property keys flattened into columns of the same name.
USER_PROPERTY_KEYS = [
    "initial_utm_medium",
    "initial_referring_domain",
    "initial_utm_campaign",
    "referrer",
    "initial_utm_source",
    "initial_referrer",
    "referring_domain",
]

FACT_COLUMNS = ["event_id", "session_event_order", "session_id", "events_list_id",
                "event_time", "event_properties_id", "user_properties_id"]

PAGE_VIEWED = "[Tracker] Page Viewed"


def _fact_projection(joined: DataFrame, list_id: str = "_list_id") -> DataFrame:
    return joined.select(
        F.col("uuid").alias("event_id"),
        F.col("event_id").alias("session_event_order"),
        F.col("session_id"),
        F.col(list_id).alias("events_list_id"),
        F.col("event_time"),
        hash_key("event_properties").alias("event_properties_id"),
        hash_key("user_properties").alias("user_properties_id"),
    )


def _list_lookup(event_list: DataFrame, distinct: bool = False) -> DataFrame:
    lookup = event_list.select(F.col("id").alias("_list_id"), F.col("name").alias("_list_name"))
    if distinct:
        lookup = lookup.distinct()
    return lookup


def fact_events(raw: DataFrame, event_list: DataFrame) -> DataFrame:
    """Event fact: raw events left-joined to the event-type list by exact name.

    No de-duplication: repeated raw rows and repeated list rows both multiply.
    """
    events = raw.select("uuid", "event_id", "session_id", "event_type", "event_time",
                        "event_properties", "user_properties")
    joined = events.join(_list_lookup(event_list),
                         events["event_type"] == F.col("_list_name"), "left")
    return _fact_projection(joined)


def dim_event_types(event_list: DataFrame) -> DataFrame:
    """Event-type dimension: the list renamed, one row per list row."""
    return event_list.select(F.col("id").alias("events_list_id"),
                             F.col("name").alias("event_name"))


def _flatten_event_properties(docs: DataFrame) -> DataFrame:
    # Parse once in its own projection; every key is then read from the VARIANT.
    parsed = docs.select(hash_key("event_properties").alias("event_properties_id"),
                         parse_doc("event_properties").alias("_doc"))
    cols = [F.col("event_properties_id")]
    for name, key, kind in EVENT_PROPERTY_KEYS:
        reader = prop_integer if kind == "integer" else prop_string
        cols.append(reader("_doc", key).alias(name))
    return parsed.select(*cols)


def event_properties_flat(raw: DataFrame) -> DataFrame:
    """Ten page and element keys of each raw row's event properties."""
    return _flatten_event_properties(raw.select("event_properties"))


def event_properties_distinct(raw: DataFrame) -> DataFrame:
    """As :func:`event_properties_flat`, once per distinct document text, so the
    key is unique and joins back to the fact without multiplying rows."""
    return _flatten_event_properties(raw.select("event_properties").distinct())


def user_properties_flat(raw: DataFrame) -> DataFrame:
    """Seven attribution keys of each raw row's user properties, keyed by ``up_id``."""
    parsed = raw.select(hash_key("user_properties").alias("up_id"),
                        parse_texts("user_properties").alias("_doc"))
    return parsed.select("up_id", *[prop_text(F.col("_doc"), k).alias(k) for k in USER_PROPERTY_KEYS])


def dim_device_family(raw: DataFrame) -> DataFrame:
    fam = raw.select("device_family").distinct()
    return fam.select(hash_key("device_family").alias("device_family_id"), "device_family")


def dim_device_type(raw: DataFrame) -> DataFrame:
    pairs = raw.select("device_type", "device_family").distinct()
    return pairs.select(hash_key("device_type").alias("device_type_id"),
                        F.coalesce("device_type", "device_family").alias("device_name"),
                        hash_key("device_family").alias("device_family_id"))


def dim_os(raw: DataFrame) -> DataFrame:
    os_names = raw.select("os_name").distinct()
    return os_names.select(hash_key("os_name").alias("os_id"), "os_name")


def device_key():
    """Composite key of a device configuration."""
    return hash_key("os_name", "device_type", "device_family", "os_version")


def dim_device(raw: DataFrame) -> DataFrame:
    configs = raw.select("os_name", "device_type", "device_family", "os_version").distinct()
    return configs.select(device_key().alias("device_id"),
                          hash_key("os_name").alias("os_id"),
                          hash_key("device_type").alias("device_type_id"),
                          "os_version")


def _place_dim(raw: DataFrame, column: str, prefix: str) -> DataFrame:
    values = raw.select(column).distinct()
    return values.select(F.col(column).alias(f"{prefix}_name"),
                         hash_key(column).alias(f"{prefix}_id"))


def dim_city(raw: DataFrame) -> DataFrame:
    return _place_dim(raw, "city", "city")


def dim_country(raw: DataFrame) -> DataFrame:
    return _place_dim(raw, "country", "country")


def dim_region(raw: DataFrame) -> DataFrame:
    return _place_dim(raw, "region", "region")


def event_locations(raw: DataFrame) -> DataFrame:
    places = raw.select("ip_address", "city", "country", "region").distinct()
    return places.select(hash_key("ip_address").alias("location_id"), "ip_address",
                         hash_key("city").alias("city_id"),
                         hash_key("country").alias("country_id"),
                         hash_key("region").alias("region_id"))


def session_dim(raw: DataFrame) -> DataFrame:
    """Sessions with a device digest of (os_version, device_family, device_type).

    The digest is computed first and DISTINCT applied after, since different
    configurations can share a digest.
    """
    return raw.select(
        "session_id", "user_id",
        md5_digest("os_version", "device_family", "device_type").alias("device_id"),
        hash_key("ip_address").alias("location_id"),
    ).distinct()


def session_dim_joinable(raw: DataFrame) -> DataFrame:
    """Sessions keyed by the device dimension's composite key, so they join to it."""
    return raw.select(
        "session_id", "user_id",
        device_key().alias("device_id"),
        hash_key("ip_address").alias("location_id"),
    ).distinct()


def gold_events(fact: DataFrame, dim_types: DataFrame) -> DataFrame:
    """Gold view: fact left-joined to the event-type dimension, fact columns only.

    The join is kept (not eliminated) because repeated dimension rows multiply
    fact rows.
    """
    dim = dim_types.select(F.col("events_list_id").alias("_dim_id"))
    joined = fact.join(dim, fact["events_list_id"] == F.col("_dim_id"), "left")
    return joined.select(*[fact[c] for c in FACT_COLUMNS])


def gold_events_named(raw: DataFrame, event_list: DataFrame) -> DataFrame:
    """Fact rows with their event name, counting each distinct list entry once."""
    events = raw.select("uuid", "event_id", "session_id", "event_type", "event_time",
                        "event_properties", "user_properties")
    joined = events.join(_list_lookup(event_list, distinct=True),
                         events["event_type"] == F.col("_list_name"), "left")
    return joined.select(
        F.col("uuid").alias("event_id"),
        F.col("event_id").alias("session_event_order"),
        "session_id",
        F.col("_list_id").alias("events_list_id"),
        F.col("_list_name").alias("event_name"),
        "event_time",
        hash_key("event_properties").alias("event_properties_id"),
        hash_key("user_properties").alias("user_properties_id"),
    )


def user_properties_distinct(raw: DataFrame) -> DataFrame:
    """As :func:`user_properties_flat`, once per distinct document text, so
    ``up_id`` is unique and joins back to the fact without multiplying rows."""
    return user_properties_flat(raw.select("user_properties").distinct())
