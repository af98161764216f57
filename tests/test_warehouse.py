"""Refreshing and erasing leave every table as a full build would."""

from collections import Counter

import pytest
from eventlake.plans.warehouse import TABLES, model
from eventlake.sinks.tables import append_table, read_stored, replace_table, version_data, versions
from tests.conftest import rows_of, tables

EARLY = "server_upload_time < timestamp_ntz'2026-09-15'"


@pytest.fixture
def source(spark):
    folder = tables("odd")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("export_events", "event_types")]


def contents(df):
    return Counter(rows_of(df))


def state(warehouse):
    return {t: versions(warehouse.spark, warehouse.path(t)) for t in TABLES}


def assert_full_build(warehouse, raw, types, but=()):
    for name in TABLES:
        if name not in but:
            assert contents(warehouse.table(name)) == contents(model(name, raw, types)), name


def made_up_events(spark):
    """Events of five users, two event types and an anonymous device; every tenth is delivered twice, once by another user."""
    events = spark.range(220).selectExpr(
        "concat('e', id % 200) AS uuid", "id AS event_id", "id % 30 AS session_id", "if(id % 2 = 0, 'open', 'close') AS event_type",
        "timestamp_ntz'2026-09-10' + make_dt_interval(id % 10) AS event_time",
        "timestamp_ntz'2026-09-10' + make_dt_interval(id % 10) AS server_upload_time",
        """concat('{"referrer":"r', id % 7, '"}') AS event_properties""", """concat('{"referrer":"u', id % 3, '"}') AS user_properties""",
        "if(id % 11 = 0, NULL, concat('user', (id + id div 200) % 5)) AS user_id", "concat('device', id % 5) AS device_id",
        *(f"concat('{c}', id % 6) AS {c}" for c in ("device_family", "device_type", "os_name", "os_version", "city", "country",
                                                    "region", "ip_address")))
    return events, spark.createDataFrame([(1, "open"), (2, "close")], "id long, name string")


def test_versions_stay_readable_and_unfinished_writes_dont_count(spark, scratch):
    path = f"{scratch}/numbers"
    first = replace_table(spark.range(3).toDF("n"), path)
    append_table(spark.range(3, 5).toDF("n"), path)
    second = read_stored(spark, path)
    replace_table(spark.range(9, 10).toDF("n"), path)
    spark.range(100).toDF("n").write.parquet(f"{path}/data-unfinished")
    assert first.count() == 3 and second.count() == 5
    assert [r.n for r in read_stored(spark, path).collect()] == [9]
    names = versions(spark, path)
    assert [read_stored(spark, path, v).count() for v in names] == [3, 5, 1]
    assert len(version_data(spark, path, names[1])) == 2


def test_two_jobs_can_replace_a_table_at_once(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(4) as pool:
        stored = list(pool.map(lambda n: replace_table(spark.range(n).toDF("n"), f"{scratch}/same"), range(1, 9)))
    assert [table.count() for table in stored] == list(range(1, 9))
    assert read_stored(spark, f"{scratch}/same").count() in range(1, 9)
