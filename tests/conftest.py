import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from eventlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


_DERIVED = {}


def tables(name: str) -> str:
    """Folder of one test dataset: 'sf0.001', 'sf0.01', 'sf0.1', 'odd', or
    'odd-untied' (the odd tables without the uuids whose earliest copies tie
    on upload time yet differ, for which the kept copy is left open)."""
    if name == "odd-untied":
        if name not in _DERIVED:
            _DERIVED[name] = _untied_copy(os.path.join(data_root(), "odd"))
        return _DERIVED[name]
    return os.path.join(data_root(), name)


def _untied_copy(src: str) -> str:
    import duckdb

    dst = tempfile.mkdtemp(prefix="eventlake-untied-")
    con = duckdb.connect()
    for fname in os.listdir(src):
        if not fname.endswith(".parquet"):
            continue
        if fname == "export_events.parquet":
            con.execute(f"""
                COPY (
                  WITH e AS (SELECT * FROM read_parquet('{src}/{fname}')),
                  m AS (SELECT uuid, min(server_upload_time) AS mu FROM e GROUP BY uuid),
                  tied AS (SELECT e.uuid FROM e JOIN m ON e.uuid = m.uuid AND e.server_upload_time = m.mu
                           GROUP BY e.uuid HAVING count(DISTINCT e) > 1)
                  SELECT * FROM e WHERE uuid NOT IN (SELECT uuid FROM tied)
                ) TO '{dst}/{fname}' (FORMAT parquet)""")
        else:
            con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{fname}')) TO '{dst}/{fname}' (FORMAT parquet)")
    return dst


@pytest.fixture(scope="session")
def spark():
    lake = tempfile.mkdtemp(prefix="eventlake-test-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.eventlake.root": lake,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="eventlake-case-")


def duck_query(tables_dir: str, sql: str, table_names=None):
    """Run ``sql`` in DuckDB with each ``<name>.parquet`` of ``tables_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for fname in sorted(os.listdir(tables_dir)):
        if fname.endswith(".parquet"):
            name = fname[:-len(".parquet")]
            if table_names is None or name in table_names:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{fname}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_result, check_names=True):
    cols, rows = duck_result
    if check_names:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    got = Counter(rows_of(spark_df))
    want = Counter(tuple(_norm(x) for x in r) for r in rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
