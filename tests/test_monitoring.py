"""Key links, as-of joins and cohort windows against plain joins and loops."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from eventlake.jobs import reports as jobs
from eventlake.operators.asof import with_last_earlier
from eventlake.plans import marketing
from tests.conftest import  rows_of, tables


def test_last_earlier_value_of_a_busy_key(spark):
    """Made-up rows: one key has a third of all, times tie, and values are often missing."""
    rng = random.Random(5)
    start = dt.datetime(2026, 8, 1)
    rows = [(rng.choice(["busy", f"k{rng.randrange(40)}", f"k{rng.randrange(40)}"]),
             start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 4, 7)), i, rng.choice([None, None, f"v{i}"]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, n long, value string")
    found = {r.n: r.last for r in with_last_earlier(df, "key", ["at", "n"], F.col("value"), "last").collect()}
    latest = {}
    for key, at, n, value in sorted(rows):
        assert found[n] == latest.get(key), (key, at, n)
        latest[key] = value or latest.get(key)
    assert len(found) == len(rows)


def test_cohort_definitions_and_window_ends(spark):
    """Made-up cohorts, most of them unusable, and events around the ends of a one-day window."""
    at = dt.datetime(2026, 9, 2, 12)
    definitions = [None, "", "[1]", '{"type":"event","event":"a","window_days":1}', '{"type":"event","event":"a","window_days":"1"}',
                   '{"type":"event","event":"a","window_days":1.5}', '{"type":"event","event":"a","window_days":0}',
                   '{"type":"event","event":5,"window_days":1}', '{"type":"users","event":"a","window_days":1}',
                   '{"type":"event","event":"a","event":"a","window_days":1}', '{"type":"event","event":"a","window_days":1e30}']
    cohorts = spark.createDataFrame([(f"c{i:02d}", 1, "n", at, d) for i, d in enumerate(definitions)],
                                    "cohort_id string, app_id long, name string, last_computed timestamp_ntz, definition string")
    second = dt.timedelta(seconds=1)
    times = {"late": at + second, "last": at, "first": at - dt.timedelta(days=1) + second, "early": at - dt.timedelta(days=1)}
    events = [(1, "a", user, user, t) for user, t in times.items()] + [
        (1, "a", "last", "last", at), (2, "a", "other app", "x", at), (1, "A", "other name", "y", at), (1, "a", None, "z", at)]
    raw = spark.createDataFrame(events, "app_id long, event_type string, user_id string, uuid string, event_time timestamp_ntz")
    rules = marketing.cohort_rules(cohorts)
    assert [r.cohort_id for r in rules.where("reason IS NULL").orderBy("cohort_id").collect()] == ["c03", "c10"]
    found = rows_of(marketing.cohort_members(raw, rules).select("cohort_id", "user_id", "matching_events"))
    assert sorted(found) == [("c03", "first", 1), ("c03", "last", 1), *(("c10", u, 1) for u in ("early", "first", "last"))]


@pytest.mark.parametrize("report", ["top_pages_daily", "approx_top_pages", "referrer_attribution"])
def test_properties_are_not_shuffled(spark, capsys, report):
    getattr(jobs, report)(spark, tables("sf0.001")).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("_properties#" in columns for columns in shuffled)
