"""The reporting mart against a plain Python statement of its rules."""

import json

import pytest

from eventlake.jobs import reports, silver
from eventlake.plans.mart import COLUMNS
from tests.conftest import tables


def properties(text):
    """The document as a dict; empty if it isn't one, or repeats a key."""
    pairs = []
    try:
        read = json.loads(text or "", object_pairs_hook=lambda found: pairs.append(found) or dict(found))
    except ValueError:
        return {}
    return read if isinstance(read, dict) and all(len(dict(p)) == len(p) for p in pairs) else {}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_mart_has_every_event_once(spark, dataset):
    folder = tables(dataset)
    raw = spark.read.parquet(f"{folder}/export_events.parquet").collect()
    ids = {}
    for r in spark.read.parquet(f"{folder}/event_types.parquet").where("id IS NOT NULL").collect():
        ids[r.name] = min(r.id, ids.get(r.name, r.id))
    person = {(r.node_kind, r.node): r.component for r in reports.identity_stitching(spark, folder).collect()}
    copies = {}
    for r in raw:
        copies.setdefault(r.uuid, []).append(r)

    got = silver.gold_event_mart(spark, folder)
    assert got.columns == COLUMNS
    rows = got.collect()
    assert len(rows) == len(copies) == len({r.uuid for r in rows})
    for row in rows:
        known = [c.server_upload_time for c in copies[row.uuid] if c.server_upload_time]
        first = [c for c in copies[row.uuid] if c.server_upload_time == min(known, default=None)]
        wanted = []
        for c in first:
            event, user = properties(c.event_properties), properties(c.user_properties)
            node = ("device", c.device_id) if c.device_id is not None else ("user", c.user_id)
            wanted.append(c.asDict() | {
                "person": person.get(node), "events_list_id": ids.get(c.event_type) if c.event_type is not None else None,
                "device_name": c.device_family if c.device_type is None else c.device_type,
                "page_path": event.get("[Tracker] Page Path"), "page_title": event.get("[Tracker] Page Title"),
                "referring_domain": event.get("referring_domain"),
                **{k: user.get(k) for k in ("initial_utm_source", "initial_utm_medium", "initial_utm_campaign")}})
        assert any(all(row[k] == w[k] for k in COLUMNS) for w in wanted), (row, wanted)
