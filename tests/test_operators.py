"""Reusable operators against brute force on rows made up in the test."""

import datetime as dt
import random
import statistics

from eventlake.operators.dedup import earliest_copy
from eventlake.operators.sessionize import next_in_order
from eventlake.operators.stats import exact_median
from eventlake.functions.keys import hash_key


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in (("odd", 7), ("even", 10), ("heavy", 5000), ("one", 1)):
        rows += [(g, round(rnd.uniform(-300, 300), 6)) for _ in range(n)]
    rows += [("ties", 1.5)] * 4 + [("ties", 2.5)] * 3 + [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = (len(vals), statistics.median(vals))
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert abs(got[g][1] - want[g][1]) < 1e-9, g


def test_next_in_order_crosses_buckets_and_keeps_null_keys(spark):
    t = lambda h, m=0: dt.datetime(2026, 8, 1, h, m)
    rows = [("d", 1, t(1), 1, "a"), ("d", 1, t(1, 30), 2, "b"), ("d", 1, t(5), 3, None),
            ("d", 1, t(9), 4, "c"), (None, 1, t(2), 1, "x"), (None, 1, t(3), 2, "y"),
            ("d", 2, t(1), 1, "z")]
    df = spark.createDataFrame(rows, "device_id string, session_id long, ts timestamp_ntz, n long, path string")
    out = {(r.device_id, r.session_id, r.n): (r._next, r._has_next)
           for r in next_in_order(df, ["device_id", "session_id"], "ts", ["n"], "path").collect()}
    assert out == {("d", 1, 1): ("b", True), ("d", 1, 2): (None, True), ("d", 1, 3): ("c", True),
                   ("d", 1, 4): (None, False), (None, 1, 1): ("y", True), (None, 1, 2): (None, False),
                   ("d", 2, 1): (None, False)}


def test_earliest_copy_is_deterministic_on_ties(spark):
    rows = [("u", dt.datetime(2026, 8, 2), "late"), ("u", dt.datetime(2026, 8, 1), "b"),
            ("u", dt.datetime(2026, 8, 1), "a"), ("v", None, "n"), ("v", dt.datetime(2026, 9, 1), "m")]
    schema = "uuid string, server_upload_time timestamp_ntz, x string"
    picks = []
    for order in (rows, rows[::-1], rows[2:] + rows[:2]):
        df = spark.createDataFrame(order, schema).repartition(3)
        picks.append({r.uuid: r.x for r in earliest_copy(df, "uuid", "server_upload_time").collect()})
    assert picks[0] == picks[1] == picks[2]
    assert picks[0]["u"] in ("a", "b") and picks[0]["v"] == "m"


def test_hash_key_values_and_separation(spark):
    # Keys of the documented encoding: first 15 hex digits of md5('<len>:<text>'), 'N' for NULL.
    rows = spark.createDataFrame([(None, None), ("", None), ("a", None), (None, "a"), ("ab", "c"),
                                  ("a", "bc"), ("Zürich😀", None)], "a string, b string")
    got = [r.k1 for r in rows.select(hash_key("a").alias("k1")).collect()]
    assert got[0] == 637755260495936586 and got[1] == 694055643354293133
    assert got[6] == 620982259234244139
    pairs = [r.k for r in rows.select(hash_key("a", "b").alias("k")).collect()]
    assert pairs[2] == 204523381727304169 and pairs[3] == 539613000970582889
    assert pairs[4] == 400596556115163089 and pairs[5] == 54521207681962245
    assert len(set(pairs)) == len(pairs)


def test_duplicate_versions_differ_by_microseconds_and_null_position(spark):
    # Made-up copies of one event: an exact repeat, a microsecond-later copy,
    # and two copies whose single NULL sits in different columns.
    from eventlake.plans.reports import duplicate_event_report
    t = dt.datetime(2026, 8, 1, 1, 2, 3, 123456)
    rows = [("u", t, "a", None), ("u", t, "a", None), ("u", t.replace(microsecond=123457), "a", None),
            ("v", t, "x", None), ("v", t, None, "x")]
    df = spark.createDataFrame(rows, "uuid string, server_upload_time timestamp_ntz, a string, b string")
    got = {r.uuid: (r.copies, r.versions) for r in duplicate_event_report(df).collect()}
    assert got == {"u": (3, 2), "v": (2, 2)}


def test_top_pages_two_phase_equals_plain_ranking(spark):
    # Made-up page views: 40 paths with tied counts over two days.
    import json
    from collections import Counter
    from eventlake.plans.reports import top_pages_daily
    rows, n = [], 0
    for day in (1, 2):
        for p in range(40):
            for _ in range((p * 7 + day) % 6 + 1):
                n += 1
                doc = json.dumps({"[Tracker] Page Path": f"/p{p:02d}"})
                rows.append((f"e{n}", "[Tracker] Page Viewed", dt.datetime(2026, 8, day, 12), dt.datetime(2026, 8, day, 13), doc))
    raw = spark.createDataFrame(rows, "uuid string, event_type string, event_time timestamp_ntz, "
                                      "server_upload_time timestamp_ntz, event_properties string")
    got = [(r.event_date.day, r.rank, r.page_path, r.views)
           for r in top_pages_daily(raw, top=10, salts=3).orderBy("event_date", "rank").collect()]
    want = []
    for day in (1, 2):
        c = Counter(json.loads(d)["[Tracker] Page Path"] for _, _, t, _, d in rows if t.day == day)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(day, i + 1, p, v) for i, (p, v) in enumerate(ranked)]
    assert got == want


def test_a_long_chain_is_one_component(spark):
    from eventlake.operators.components import bipartite_components

    links = [(f"d{i:03}", f"u{i + j:03}") for i in range(300) for j in (0, 1)] + [("e1", "v1")]
    devices, users = bipartite_components(spark.createDataFrame(links, "device string, user string"), "device", "user")
    assert {r.label for r in devices.collect() if r.node != "e1"} == {"d000"}
    assert {r.node: r.label for r in users.collect()}["v1"] == "e1"


def test_only_a_single_json_value_is_a_document(spark):
    from eventlake.functions.props import parse_doc, prop_string

    # Made-up texts: the last five are deliberately malformed.
    rows = [('{"a": 1}', "1"), (' {"a": "x"} ', "x"), ('{"a":1} x', None), ('{"a":1}{"b":2}', None), ('{"a":1},{"b":2}', None),
            ("", None), ('{"a":1', None)]
    read = spark.createDataFrame(rows, "text string, want string").select("want", prop_string(parse_doc("text"), "a").alias("got"))
    assert all(r.want == r.got for r in read.collect())


def test_numbers_keep_their_text(spark):
    from eventlake.functions.props import parse_texts, prop_text

    rows = [('{"a": 1.50}', "1.50"), ('{"b": {"a": 2.5}, "a":1e3}', "1e3"), ('{"a": 3.0}', "3.0"), ('{"a": -0}', "-0"),
            ('{"a": 12345678901234567890123456789012345678901234567890}', "12345678901234567890123456789012345678901234567890"),
            ('{"c": "1.5 \\" 2.50", "a": "3.50"}', "3.50"), ('{"a": 7}', "7"), ('{"a": true, "c": 1.0}', "true"),
            ('{"a": 01.5}', None), ('{"a": 1.5, "a": 2.50}', None), ('{"a": null, "b": 1.5}', None), ("1.50", None), (None, None),
            ('{"a": "' + "\\n1.5" * 20_000 + '", "b": 1.50}', "\n1.5" * 20_000)]
    read = spark.createDataFrame(rows, "text string, want string").select("want", prop_text(parse_texts("text"), "a").alias("got"))
    assert [r.got for r in read.collect()] == [want for _, want in rows]
