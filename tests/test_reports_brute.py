"""Reports without a SQL statement of their result, checked against brute force in Python."""

import json
from collections import Counter, defaultdict

import pytest

from eventlake.jobs import reports as jobs
from tests.conftest import duck_query, tables


def _rows(d, sql):
    return duck_query(d, sql)[1]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_daily_users_within_five_percent(spark, dataset):
    d = tables(dataset)
    exact = dict(_rows(d, "SELECT CAST(event_time AS DATE), count(DISTINCT user_id) FROM export_events "
                          "WHERE event_time IS NOT NULL GROUP BY 1"))
    got = {r.event_date: r.users_estimate for r in jobs.approx_daily_users(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd-untied"])
def test_approx_upload_lag_quantiles_rank_error(spark, dataset):
    d = tables(dataset)
    lags = sorted(r[0] for r in _rows(
        d, "SELECT (epoch_us(server_upload_time) - epoch_us(event_time)) / 1e6 FROM export_events "
           "WHERE server_upload_time IS NOT NULL AND event_time IS NOT NULL"))
    n = len(lags)
    got = {r.quantile: r.lag_seconds for r in jobs.approx_upload_lag_quantiles(spark, d).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    import bisect
    for q, v in got.items():
        assert any(abs(v - x) < 1e-6 for x in lags[max(0, bisect.bisect_left(lags, v) - 1):
                                                   bisect.bisect_right(lags, v) + 1])
        rank = bisect.bisect_right(lags, v + 1e-9)
        assert abs(rank - q * n) <= 0.001 * n + 1, (q, v, rank, n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd-untied"])
def test_approx_top_pages_error_bounds(spark, dataset):
    d = tables(dataset)
    rows = _rows(d, """
        WITH ev AS (SELECT * FROM export_events QUALIFY row_number() OVER
                    (PARTITION BY uuid ORDER BY server_upload_time) = 1)
        SELECT json_extract_string(event_properties, '$."[Tracker] Page Path"') p
        FROM ev WHERE event_type = '[Tracker] Page Viewed' AND json_valid(event_properties)
          AND len(json_keys(event_properties)) = len(list_distinct(json_keys(event_properties)))""")
    counts = Counter(p for (p,) in rows if p is not None)
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    v = ranked[9] if len(ranked) >= 10 else 0
    got = jobs.approx_top_pages(spark, d).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, min(10, len(counts)) + 1))
    for r in got:
        assert counts[r.page_path] >= v - 0.001 * n
        assert abs(r.views_estimate - counts[r.page_path]) <= 0.001 * n
    returned = {r.page_path for r in got}
    for p, c in counts.items():
        if c > v + 0.001 * n:
            assert p in returned


def _census(docs):
    rows = Counter()
    nulls = Counter()
    for (doc,) in docs:
        if doc is None:
            continue
        try:
            pairs = json.loads(doc, object_pairs_hook=lambda p: p)
        except ValueError:
            continue
        if not isinstance(pairs, list):
            continue
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            continue
        for k, v in pairs:
            rows[k] += 1
            nulls[k] += v is None
    return {k: (rows[k], nulls[k]) for k in rows}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_property_key_census_matches_python_json(spark, dataset):
    d = tables(dataset)
    want = _census(_rows(d, "SELECT event_properties FROM export_events"))
    got = {r.prop_key: (r.row_count, r.null_values)
           for r in jobs.property_key_census(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_identity_stitching_matches_union_find(spark, dataset):
    d = tables(dataset)
    rows = _rows(d, "SELECT DISTINCT device_id, user_id FROM export_events")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for dev, usr in rows:
        for node in (("device", dev), ("user", usr)):
            if node[1] is not None:
                parent.setdefault(node, node)
        if dev is not None and usr is not None:
            a, b = find(("device", dev)), find(("user", usr))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        devices = sorted(n for k, n in members if k == "device")
        for kind, node in members:
            want[(kind, node)] = (devices[0] if devices else node, len(members))
    got = {(r.node_kind, r.node): (r.component, r.members)
           for r in jobs.identity_stitching(spark, d).collect()}
    assert got == want


def test_sessionize_handles_bucket_borders_and_ties(spark):
    # Made-up events: one device whose sessions cross hour and day borders.
    from eventlake.operators.sessionize import sessionize_by_gap
    from datetime import datetime as dt
    rows = [("d1", dt(2026, 8, 1, 23, 50), "a"), ("d1", dt(2026, 8, 2, 0, 10), "b"),
            ("d1", dt(2026, 8, 2, 0, 40), "c"), ("d1", dt(2026, 8, 2, 1, 10, 0, 1), "d"),
            ("d1", dt(2026, 8, 2, 1, 10, 0, 1), "e"), ("d2", dt(2026, 8, 2, 0, 0), "f"),
            ("d1", dt(2026, 8, 2, 5, 0), "g")]
    df = spark.createDataFrame(rows, "device_id string, t timestamp_ntz, uuid string")
    got = {r.uuid: (r.session_no, r.session_start.isoformat())
           for r in sessionize_by_gap(df, "device_id", "t", "uuid").collect()}
    s1 = dt(2026, 8, 1, 23, 50).isoformat()
    s2 = dt(2026, 8, 2, 1, 10, 0, 1).isoformat()
    assert got == {"a": (1, s1), "b": (1, s1), "c": (1, s1), "d": (2, s2), "e": (2, s2),
                   "f": (1, dt(2026, 8, 2).isoformat()), "g": (3, dt(2026, 8, 2, 5).isoformat())}


class _Obj(list):
    """A JSON object kept as its ordered (key, value) pairs."""


def _kinds(docs):
    out = Counter()
    for (doc,) in docs:
        if doc is None:
            continue
        try:
            parsed = json.loads(doc, object_pairs_hook=_Obj)
        except ValueError:
            continue
        if not isinstance(parsed, _Obj) or len({k for k, _ in parsed}) != len(parsed):
            continue
        for k, v in parsed:
            if v is None:
                kind = "null"
            elif isinstance(v, bool):
                kind = "boolean"
            elif isinstance(v, (int, float)):
                kind = "integer" if float(v).is_integer() else "fraction"
            elif isinstance(v, str):
                kind = "string"
            elif isinstance(v, _Obj):
                kind = "object"
            else:
                kind = "array"
            out[(k, kind)] += 1
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_property_value_types_match_python_json(spark, dataset):
    d = tables(dataset)
    want = _kinds(_rows(d, "SELECT event_properties FROM export_events"))
    got = Counter({(r.prop_key, r.value_kind): r.row_count
                   for r in jobs.property_value_types(spark, d).collect()})
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_key_census_by_day_sums_to_census(spark, dataset):
    d = tables(dataset)
    by_day = Counter()
    for r in jobs.property_key_census_by_day(spark, d).collect():
        by_day[r.prop_key] += r.row_count
    want = _census(_rows(d, "SELECT event_properties FROM export_events"))
    assert dict(by_day) == {k: v[0] for k, v in want.items()}
