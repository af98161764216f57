import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlake.jobs import bronze as jobs
from eventlake.jobs import sql as reference_sql
from eventlake.session import Lake
from tests.conftest import assert_same_rows, duck_query, rows_of, tables


def _stage(scratch):
    """Made-up stage: drifted names, an extra column, a junk file and a text file."""
    stage = os.path.join(scratch, "stage")
    os.makedirs(stage)
    pq.write_table(pa.table({"id": pa.array([1, 2], pa.int64()), "name": ["a", "b"]}),
                   os.path.join(stage, "0_sample.parquet"))
    pq.write_table(pa.table({"ID": pa.array([3], pa.int64()), "extra": ["x"]}),
                   os.path.join(stage, "a.parquet"))
    with open(os.path.join(stage, "b.parquet"), "wb") as fh:
        fh.write(b"not a parquet file at all")
    with open(os.path.join(stage, "c.txt"), "w") as fh:
        fh.write("ignored")
    pq.write_table(pa.table({"id": ["7", "seven"]}), os.path.join(stage, "d.parquet"))
    return stage


def test_load_matches_by_name_skips_bad_files_and_never_reloads(spark, scratch):
    stage = _stage(scratch)
    lake = Lake(spark, stage, root=os.path.join(scratch, "lake"))
    first = jobs.load_feed(spark, lake, "things", stage)
    load = jobs.FeedLoad(lake, "things")
    got = sorted(rows_of(load.bronze(spark)), key=str)
    assert load.bronze(spark).columns == ["id", "name"]
    assert got == sorted([(1, "a"), (2, "b"), (3, None), (7, None), (None, None)], key=str)
    assert first["rows_loaded"] == 5
    assert first["rows_rejected"] == 2  # 'seven' could not be converted; b.parquet unreadable
    rejected = {os.path.basename(r.path): r.reason.split(":")[0]
                for r in spark.read.parquet(load.rejected_log).collect()}
    assert rejected == {"b.parquet": "unreadable", "d.parquet": "values_not_convertible"}
    again = jobs.load_feed(spark, lake, "things", stage)
    assert again["rows_loaded"] == 0
    assert load.bronze(spark).count() == 5


def test_interrupted_load_is_redone_without_duplicates(spark, scratch):
    stage = _stage(scratch)
    lake = Lake(spark, stage, root=os.path.join(scratch, "lake"))
    jobs.load_feed(spark, lake, "things", stage)
    load = jobs.FeedLoad(lake, "things")
    # Simulate a stop after the rows were written but before files were recorded.
    import shutil
    shutil.rmtree(load.loaded_log.replace("file:", ""))
    jobs.load_feed(spark, lake, "things", stage)
    assert load.bronze(spark).count() == 5


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_bronze_events_load_equals_feed(spark, dataset):
    d = tables(dataset)
    assert_same_rows(jobs.bronze_events_load(spark, d), duck_query(d, reference_sql.load("bronze_events_load")))
    assert_same_rows(jobs.bronze_events_load(spark, d), duck_query(d, reference_sql.load("bronze_events_load")))


def test_feed_counts_match_tables(spark):
    d = tables("sf0.01")
    assert_same_rows(jobs.bronze_feed_counts(spark, d), duck_query(d, reference_sql.load("bronze_feed_counts")))


def test_schema_report_lists_file_columns(spark):
    d = tables("sf0.01")
    rows = jobs.schema_inference_report(spark, d).orderBy("ordinal_position").collect()
    schema = spark.read.parquet(f"{d}/export_events.parquet").schema
    assert [r.column_name for r in rows] == schema.names
    assert rows[4].data_type == "timestamp_ntz" and rows[0].data_type == "string"
    assert [r.ordinal_position for r in rows] == list(range(1, len(schema.names) + 1))


def test_preview_rows_come_from_the_feed(spark):
    d = tables("odd")
    feed = spark.read.parquet(f"{d}/export_events.parquet")
    preview = jobs.feed_preview(spark, d)
    assert preview.count() == min(10, feed.count())
    assert preview.exceptAll(feed).count() == 0


def test_stage_listing_sizes(spark):
    d = tables("sf0.001")
    listed = {os.path.basename(r.path): r.length for r in jobs.stage_listing_report(spark, d).collect()}
    on_disk = {f: os.path.getsize(os.path.join(d, f)) for f in os.listdir(d)
               if not f.startswith((".", "_")) and os.path.getsize(os.path.join(d, f)) > 0}
    assert listed == on_disk


def test_file_with_damaged_pages_is_reported_not_fatal(spark, scratch):
    # Made-up stage: one good file and one whose compressed data pages are damaged
    # while its footer still reads.
    stage = os.path.join(scratch, "stage")
    os.makedirs(stage)
    good = pa.table({"id": pa.array(range(100), pa.int64()), "name": [f"n{i}" for i in range(100)]})
    pq.write_table(good, os.path.join(stage, "a.parquet"), compression="snappy")
    bad_path = os.path.join(stage, "b.parquet")
    pq.write_table(good, bad_path, compression="snappy")
    data = bytearray(open(bad_path, "rb").read())
    footer_len = int.from_bytes(data[-8:-4], "little")
    for i in range(8, len(data) - footer_len - 8):
        data[i] = 0xFF
    with open(bad_path, "wb") as fh:
        fh.write(bytes(data))
    pq.read_metadata(bad_path)  # the footer is intact
    lake = Lake(spark, stage, root=os.path.join(scratch, "lake"))
    result = jobs.load_feed(spark, lake, "things", stage)
    load = jobs.FeedLoad(lake, "things")
    assert load.bronze(spark).count() == 100
    reasons = {os.path.basename(r.path): r.reason for r in spark.read.parquet(load.rejected_log).collect()}
    assert reasons == {"b.parquet": "rows_not_readable"}
    assert result["rows_rejected"] == 100
    assert jobs.load_feed(spark, lake, "things", stage)["rows_loaded"] == 0


def test_feed_in_a_folder_with_a_space_counts_right(spark, scratch):
    folder = os.path.join(scratch, "vendor feeds+1")
    for name in jobs.FEEDS.values():
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")
    whole_files = jobs.bronze_feed_counts(spark, tables("sf0.001"))
    assert_same_rows(jobs.bronze_feed_counts(spark, folder), (whole_files.columns, rows_of(whole_files)))


def test_repaired_file_loads_on_the_next_run(spark, scratch):
    stage = _stage(scratch)
    lake = Lake(spark, stage, root=os.path.join(scratch, "lake"))
    jobs.load_feed(spark, lake, "things", stage)
    load = jobs.FeedLoad(lake, "things")
    assert load.rejected(spark) == 2
    pq.write_table(pa.table({"id": pa.array([9], pa.int64())}), os.path.join(stage, "b.parquet"))
    assert jobs.load_feed(spark, lake, "things", stage)["rows_loaded"] == 1
    assert load.bronze(spark).count() == 6
    assert load.rejected(spark) == 1
