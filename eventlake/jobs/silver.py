"""Silver and gold jobs over the staged feeds.

Each job reads bronze inputs from ``tables_dir``, builds its model, replaces the
model's table under the lake root and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans import mart, silver
from eventlake.session import Lake
from eventlake.sinks.tables import replace_table, replace_tables
from eventlake.sources.tables import event_list, raw_events

# The thirteen silver tables, in build order, with the model building each one.
SILVER_MODELS = {
    "fact_events": lambda raw, lst: silver.fact_events(raw, lst),
    "dim_event_types": lambda raw, lst: silver.dim_event_types(lst),
    "event_properties_flat": lambda raw, lst: silver.event_properties_flat(raw),
    "user_properties_flat": lambda raw, lst: silver.user_properties_flat(raw),
    "dim_device_family": lambda raw, lst: silver.dim_device_family(raw),
    "dim_device_type": lambda raw, lst: silver.dim_device_type(raw),
    "dim_os": lambda raw, lst: silver.dim_os(raw),
    "dim_device": lambda raw, lst: silver.dim_device(raw),
    "dim_city": lambda raw, lst: silver.dim_city(raw),
    "dim_country": lambda raw, lst: silver.dim_country(raw),
    "dim_region": lambda raw, lst: silver.dim_region(raw),
    "event_locations": lambda raw, lst: silver.event_locations(raw),
    "session_dim": lambda raw, lst: silver.session_dim(raw),
}


def build_model(spark: SparkSession, tables_dir: str, name: str,
                raw: DataFrame | None = None, lst: DataFrame | None = None) -> DataFrame:
    """Build one silver table from bronze and store it, replacing earlier contents."""
    raw = raw if raw is not None else raw_events(spark, tables_dir)
    lst = lst if lst is not None else event_list(spark, tables_dir)
    lake = Lake(spark, tables_dir)
    return replace_table(SILVER_MODELS[name](raw, lst), lake.path("silver", name))


def build_all(spark: SparkSession, tables_dir: str, raw: DataFrame, lst: DataFrame,
              layer: str) -> dict[str, DataFrame]:
    """Build and store all thirteen silver tables from ``raw`` and ``lst``, writing
    independent tables concurrently."""
    lake = Lake(spark, tables_dir)
    return replace_tables({name: (model(raw, lst), lake.path(layer, name))
                           for name, model in SILVER_MODELS.items()})


def define_views(spark: SparkSession, tables_dir: str, fact: DataFrame, dim_types: DataFrame) -> None:
    """Define the gold view and the user-property view.

    ``gold_events`` reads the stored fact and event-type dimension; the
    user-property view is evaluated over bronze on every read.
    """
    silver.gold_events(fact, dim_types).createOrReplaceTempView("gold_events")
    silver.user_properties_flat(raw_events(spark, tables_dir)).createOrReplaceTempView(
        "user_properties_view")


def fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "fact_events")


def dim_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_event_types")


def event_properties_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "event_properties_flat")


def user_properties_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = build_model(spark, tables_dir, "user_properties_flat")
    silver.user_properties_flat(raw_events(spark, tables_dir)).createOrReplaceTempView(
        "user_properties_view")
    return stored


def dim_device_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_device_family")


def dim_device_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_device_type")


def dim_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_os")


def dim_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_device")


def dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_city")


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_country")


def dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "dim_region")


def event_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "event_locations")


def session_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model(spark, tables_dir, "session_dim")


def gold_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact and event-type dimension, define the gold view and serve it."""
    raw, lst = raw_events(spark, tables_dir), event_list(spark, tables_dir)
    lake = Lake(spark, tables_dir)
    stored = replace_tables({name: (SILVER_MODELS[name](raw, lst), lake.path("silver", name))
                             for name in ("fact_events", "dim_event_types")})
    define_views(spark, tables_dir, stored["fact_events"], stored["dim_event_types"])
    return spark.table("gold_events")


def gold_event_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the reporting mart and store it by event day, so that dashboards read only the days they show."""
    rows = mart.event_mart(raw_events(spark, tables_dir), event_list(spark, tables_dir))
    # Rebalancing gives each day few files and splits a day that is too large for one task.
    by_day = rows.withColumn("event_day", F.to_date("event_time")).hint("rebalance", "event_day")
    return replace_table(by_day, Lake(spark, tables_dir).path("gold", "event_mart"), ["event_day"]).select(*mart.COLUMNS)


def silver_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all thirteen silver tables from bronze; one row count per table."""
    raw, lst = raw_events(spark, tables_dir), event_list(spark, tables_dir)
    stored = build_all(spark, tables_dir, raw, lst, "silver")
    counts = []
    define_views(spark, tables_dir, stored["fact_events"], stored["dim_event_types"])
    for name, table in stored.items():
        counts.append(table.groupBy().count().select(F.lit(name).alias("table_name"),
                                                      F.col("count").alias("row_count")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def event_properties_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.event_properties_distinct(raw_events(spark, tables_dir))


def session_dim_joinable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.session_dim_joinable(raw_events(spark, tables_dir))


def gold_events_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.gold_events_named(raw_events(spark, tables_dir), event_list(spark, tables_dir))


def user_properties_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.user_properties_distinct(raw_events(spark, tables_dir))
