"""Keep one copy of each repeated key.

Exports re-send events: the same uuid can arrive several times, with later
upload times and sometimes different contents. Reports count each event once,
using the earliest-received copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_copy(df: DataFrame, key: str = "uuid", order_by: str = "server_upload_time",
                  columns: Sequence[str] | None = None, tie: str | None = None) -> DataFrame:
    """One row per ``key``: the copy with the least ``order_by``.

    Runs as one aggregation keyed by ``key`` with a map-side partial step
    (``min_by``), so repeated copies are merged before the shuffle. Only the
    requested ``columns`` travel through it, which keeps the scan pruned.
    Copies tied on ``order_by`` are broken by a 64-bit hash of the payload, so
    reruns keep the same copy whatever the input order, without comparing
    whole rows; ``tie`` names a column that holds such a hash already. Rows with a NULL key form one group, like any other key value.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    if not cols:
        return df.select(key).distinct()
    payload = F.struct(*[F.col(c) for c in cols])
    # A NULL order value must never win; push it after every real value.
    tie_break = F.col(tie) if tie else F.xxhash64(*[F.col(c) for c in cols])
    order = F.struct(F.col(order_by).isNull(), F.col(order_by), tie_break)
    picked = (df.groupBy(key)
              .agg(F.min_by(payload, order).alias("_copy")))
    return picked.select(key, *[F.col("_copy")[c].alias(c) for c in cols])


def dedup_events(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw events reduced to the earliest-received copy of each uuid, keeping
    only ``columns`` (all columns by default)."""
    cols = list(columns) if columns else raw.columns
    needed = list(dict.fromkeys(["uuid", *cols, "server_upload_time"]))
    out = earliest_copy(raw.select(*needed), "uuid", "server_upload_time")
    return out.select(*cols)
