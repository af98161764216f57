"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one
task; a service account or a bot device can then hold a third of the data in a
single sort. The operators here split each key's rows into time buckets
(one hour by default), run the window inside ``(key, bucket)`` and carry values
across bucket borders through a small per-bucket summary, so the result is exact
while no task holds more than one key-bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import checkpointed

_BUCKET = "_bucket"


def time_bucket(ts: str, bucket: str) -> Column:
    """Calendar bucket index of a wall-clock time: days (or hours) since 1970-01-01.

    Built from the date and hour fields, so it does not depend on the session
    time zone; it only has to grow with time.
    """
    days = F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")).cast("long")
    if bucket == "day":
        return days
    if bucket == "hour":
        return days * 24 + F.hour(F.col(ts))
    raise ValueError(bucket)


def sessionize_by_gap(events: DataFrame, key: str, ts: str, tie: str,
                      gap_seconds: int = 1800, bucket: str = "hour") -> DataFrame:
    """Number gap-separated sessions per ``key``.

    Rows are ordered by ``(ts, tie)`` within each key. A session starts at a
    key's first row and at every row more than ``gap_seconds`` after the
    previous row. Adds ``session_no`` (1, 2, ... in time order per key) and
    ``session_start`` (``ts`` of the session's first row). Rows with a NULL
    key or time must be removed by the caller.
    """
    keys = [key, _BUCKET]
    df = checkpointed(events.withColumn(_BUCKET, time_bucket(ts, bucket)))
    in_bucket = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tie))

    # Previous time: inside the bucket from the window, across the border from
    # the last time of the previous non-empty bucket of the same key.
    bucket_last = (df.groupBy(*keys).agg(F.max(ts).alias("_bucket_last"))
                   .withColumn("_prev_bucket_last",
                               F.lag("_bucket_last").over(Window.partitionBy(key).orderBy(_BUCKET)))
                   .drop("_bucket_last"))
    df = (df.withColumn("_prev_in_bucket", F.lag(ts).over(in_bucket))
            .join(bucket_last, keys, "left")
            .withColumn("_prev", F.coalesce("_prev_in_bucket", "_prev_bucket_last")))
    gap = F.lit(gap_seconds * 1_000_000)
    df = checkpointed(df.withColumn("_is_start", F.col("_prev").isNull()
                                    | (F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col(ts)) > gap)))

    # Session numbers and start times carried across buckets.
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = (df.groupBy(*keys)
                  .agg(F.sum(F.col("_is_start").cast("long")).alias("_starts"),
                       F.max(F.when(F.col("_is_start"), F.col(ts))).alias("_last_start")))
    before = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys,
        F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_starts_before"),
        F.max("_last_start").over(before).alias("_start_before"))
    df = (df.join(per_bucket, keys, "left")
            .withColumn("session_no", F.col("_starts_before")
                        + F.sum(F.col("_is_start").cast("long")).over(running))
            .withColumn("session_start",
                        F.coalesce(F.max(F.when(F.col("_is_start"), F.col(ts))).over(running),
                                   F.col("_start_before"))))
    return df.drop(_BUCKET, "_prev_in_bucket", "_prev_bucket_last", "_prev", "_is_start",
                   "_starts_before", "_start_before")


def change_points(events: DataFrame, key: str, ts: str, tie: str, value: str,
                  bucket: str = "hour") -> DataFrame:
    """Rows whose ``value`` differs (NULL-safe) from the previous row of the same key.

    Rows are ordered by ``(ts, tie)`` per key; each key's first row is a change
    point. Returns the change-point rows with an added ``_next_change`` column:
    the ``ts`` of the key's following change point (NULL for the last).
    """
    keys = [key, _BUCKET]
    df = checkpointed(events.withColumn(_BUCKET, time_bucket(ts, bucket)))
    in_bucket = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tie))
    order = F.struct(F.col(ts), F.col(tie))
    bucket_last = (df.groupBy(*keys)
                   .agg(F.max_by(F.struct(F.col(value).alias("v")), order).alias("_last"))
                   .withColumn("_prev_bucket",
                               F.lag("_last").over(Window.partitionBy(key).orderBy(_BUCKET)))
                   .select(*keys, "_prev_bucket"))
    df = (df.withColumn("_row", F.row_number().over(in_bucket))
            .withColumn("_prev_in_bucket", F.lag(value).over(in_bucket))
            .join(bucket_last, keys, "left"))
    prev_value = F.when(F.col("_row") == 1, F.col("_prev_bucket.v")).otherwise(F.col("_prev_in_bucket"))
    first_of_key = (F.col("_row") == 1) & F.col("_prev_bucket").isNull()
    changes = df.filter(first_of_key | ~F.col(value).eqNullSafe(prev_value))
    # Change points are few per key, so one window per key is cheap here.
    changes = changes.withColumn(
        "_next_change", F.lead(ts).over(Window.partitionBy(key).orderBy(F.col(ts), F.col(tie))))
    return changes.drop(_BUCKET, "_row", "_prev_in_bucket", "_prev_bucket")


def next_in_order(events: DataFrame, keys: Sequence[str], ts: str, ties: Sequence[str],
                  value: str, bucket: str = "hour") -> DataFrame:
    """Add ``_next``: ``value`` of the following row of the same key, rows ordered
    by ``(ts, *ties)``; NULL keys form their own group. ``_has_next`` tells a
    last row apart from a following row whose value is NULL.

    The window runs inside ``(key, time bucket)``; a bucket's last row takes the
    first value of the key's next non-empty bucket from a per-bucket summary.
    """
    keys = list(keys)
    kb = keys + [_BUCKET]
    order = [F.col(ts), *[F.col(t) for t in ties]]
    df = checkpointed(events.withColumn(_BUCKET, time_bucket(ts, bucket)))
    w = Window.partitionBy(*kb).orderBy(*order)
    firsts = (df.groupBy(*kb)
              .agg(F.min_by(F.struct(F.col(value).alias("v")),
                            F.struct(*[F.col(ts).isNotNull(), *order])).alias("_first")))
    firsts = firsts.withColumn(
        "_following", F.lead("_first").over(Window.partitionBy(*keys).orderBy(_BUCKET)))
    summary = firsts.select(*[F.col(c).alias(f"_s_{c}") for c in kb], "_following")
    df = (df.withColumn("_lead", F.lead(value).over(w))
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    cond = None
    for c in kb:
        term = df[c].eqNullSafe(summary[f"_s_{c}"])
        cond = term if cond is None else cond & term
    joined = df.join(summary, cond, "left").drop(*[f"_s_{c}" for c in kb])
    return (joined
            .withColumn("_next", F.when(F.col("_last"), F.col("_following.v")).otherwise(F.col("_lead")))
            .withColumn("_has_next", ~F.col("_last") | F.col("_following").isNotNull())
            .drop(_BUCKET, "_lead", "_last", "_following"))
