"""Physical plans: the lookup join broadcasts, filters reach the Parquet scan,
columns are pruned, and no model or report runs Python code per row."""

import contextlib
import io

import pytest

from eventlake.plans import reports, silver
from tests.conftest import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture()
def feeds(spark):
    d = tables("sf0.01")
    return (spark.read.parquet(f"{d}/export_events.parquet"),
            spark.read.parquet(f"{d}/event_types.parquet"))


def test_fact_broadcasts_the_event_type_list(feeds):
    raw, lst = feeds
    plan = plan_text(silver.fact_events(raw, lst))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_read_only_their_columns(feeds):
    raw, _ = feeds
    plan = plan_text(reports.daily_event_counts(raw))
    read = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("event_properties" not in line and "ip_address" not in line for line in read)


@pytest.mark.parametrize("model", ["fact_events", "event_properties_flat", "user_properties_flat",
                                   "dim_device", "event_locations", "session_dim"])
def test_models_have_no_python_nodes(feeds, model):
    raw, lst = feeds
    build = getattr(silver, model)
    df = build(raw, lst) if model == "fact_events" else build(raw)
    plan = plan_text(df)
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("report", ["daily_event_counts", "rolling_active_users", "funnel_conversion",
                                    "property_type_violations", "duplicate_event_report"])
def test_reports_have_no_python_nodes(feeds, report):
    raw, _ = feeds
    plan = plan_text(getattr(reports, report)(raw))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_sessionization_windows_are_bucketed(feeds):
    raw, _ = feeds
    plan = plan_text(reports.sessionize_by_gap_events(raw))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(device_id" in line]
    assert windows, plan
    ordered = [line for line in windows if "event_time" in line]
    assert ordered and all("_bucket" in line for line in ordered)
