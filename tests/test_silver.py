import pytest

from eventlake.jobs import silver as jobs
from tests.conftest import  tables

SILVER_WITH_SQL = [
    "fact_events", "dim_event_types", "event_properties_flat", "user_properties_flat",
    "dim_device_family", "dim_device_type", "dim_os", "dim_device", "dim_city",
    "dim_country", "dim_region", "event_locations", "session_dim", "gold_events",
    "gold_events_named", "event_properties_distinct", "session_dim_joinable",
    "user_properties_distinct",
]


def test_full_build_counts_every_table(spark):
    d = tables("sf0.001")
    out = {r.table_name: r.row_count for r in jobs.silver_full_build(spark, d).collect()}
    assert set(out) == set(jobs.SILVER_MODELS)
    raw_rows = spark.read.parquet(f"{d}/export_events.parquet").count()
    assert out["event_properties_flat"] == raw_rows
    assert out["user_properties_flat"] == raw_rows
    assert spark.table("gold_events").count() >= out["fact_events"]
    assert spark.table("user_properties_view").count() == raw_rows


def test_gold_view_keeps_fact_count_when_list_has_no_repeats(spark):
    # Made-up rows for this test: one event type listed once, one unknown type.
    raw = spark.createDataFrame(
        [("a", 1, 10, "click", None, '{"x":1}', None), ("b", 2, 10, "other", None, None, "{}")],
        "uuid string, event_id bigint, session_id bigint, event_type string, "
        "event_time timestamp_ntz, event_properties string, user_properties string")
    lst = spark.createDataFrame([(1, "click")], "id bigint, name string")
    from eventlake.plans import silver
    fact = silver.fact_events(raw, lst)
    gold = silver.gold_events(fact, silver.dim_event_types(lst))
    assert gold.count() == fact.count() == 2


def test_repeated_list_entry_multiplies_twice(spark):
    # Made-up rows: the list delivers (1, 'click') twice; one click event.
    raw = spark.createDataFrame(
        [("a", 1, 10, "click", None, None, None)],
        "uuid string, event_id bigint, session_id bigint, event_type string, "
        "event_time timestamp_ntz, event_properties string, user_properties string")
    lst = spark.createDataFrame([(1, "click"), (1, "click")], "id bigint, name string")
    from eventlake.plans import silver
    fact = silver.fact_events(raw, lst)
    assert fact.count() == 2
    assert silver.gold_events(fact, silver.dim_event_types(lst)).count() == 4
    assert silver.gold_events_named(raw, lst).count() == 1
