import datetime as dt

import pytest

from eventlake.jobs import refresh as jobs
from tests.conftest import  tables

REFRESH_WITH_SQL = ["fact_refresh_merge", "fact_refresh_high_water_mark", "refresh_loss_report",
                    "dimension_refresh", "bronze_uuid_dedup", "user_profile_upsert"]


def _t(h):
    return dt.datetime(2026, 8, 1, h) if h is not None else None


def test_profile_upsert_keeps_latest_and_is_order_free(spark):
    # Made-up profile states; the older incoming event must not overwrite.
    cols = ("user_id string, last_seen timestamp_ntz, plan string, locale string, platform string, "
            "country string, city string, _upload timestamp_ntz, _uuid string")
    stored = spark.createDataFrame([("u1", _t(12), "pro", "en", "Web", "FR", "Paris", _t(12), "x")], cols)
    older = spark.createDataFrame([("u1", _t(9), "free", "en", "Web", "FR", "Lyon", _t(13), "y"),
                                   ("u2", _t(9), "free", None, "iOS", None, None, _t(9), "z")], cols)
    merged = {r.user_id: r.plan for r in jobs.upsert_profiles(stored, older).collect()}
    assert merged == {"u1": "pro", "u2": "free"}
    again = {r.user_id: r.plan for r in jobs.upsert_profiles(older, stored).collect()}
    assert again == merged


def test_new_events_reach_the_gold_view_once(spark, scratch):
    src = tables("sf0.001")
    raw = spark.read.parquet(f"{src}/export_events.parquet").dropDuplicates(["uuid"]).where("uuid IS NOT NULL")
    types = spark.read.parquet(f"{src}/event_types.parquet").dropDuplicates(["name"])
    types.write.parquet(f"{scratch}/event_types.parquet")
    raw.where("hash(uuid) % 2 = 0").write.parquet(f"{scratch}/export_events.parquet")
    first = jobs.fact_events_append(spark, scratch).count()
    raw.where("hash(uuid) % 2 != 0").write.mode("append").parquet(f"{scratch}/export_events.parquet")
    added = jobs.fact_events_append(spark, scratch).count()
    assert first and added and first + added == raw.count() == spark.table("gold_events").count()
    assert jobs.fact_events_append(spark, scratch).count() == 0
    assert spark.table("gold_events").count() == raw.count()
