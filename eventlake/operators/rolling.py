"""Distinct entities active in trailing windows of days, without exploding rows.

"Users active in the L days ending on D" is computed from the distinct
``(group, entity, day)`` activity pairs. Sorting each entity's active days,
day ``d_i`` covers the targets ``[d_i, min(d_i + L - 1, d_{i+1} - 1)]``; the
covered ranges are disjoint, so adding +1 at the start and -1 after the end of
every range and taking a running sum over days counts each entity at most once
per target day. The work is linear in the activity pairs for any ``L`` (instead
of ``L`` copies of each pair), and the per-entity window only ever holds one
entity's active days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coverage_deltas(activity: DataFrame, groups: Sequence[str], entity: str, day: str,
                    length_col: str) -> DataFrame:
    """+1/-1 day deltas of trailing-window coverage.

    ``activity`` holds distinct ``(*groups, entity, day)`` rows and a window
    length column ``length_col`` (days). Returns ``(*groups, length_col, day,
    delta)`` summed per day.
    """
    w = Window.partitionBy(*groups, length_col, entity).orderBy(day)
    spans = activity.withColumn("_next", F.lead(day).over(w)).withColumn(
        "_end", F.least(F.date_add(F.col(day), F.col(length_col) - 1),
                        F.coalesce(F.date_sub(F.col("_next"), 1), F.lit("9999-12-31").cast("date"))))
    starts = spans.select(*groups, length_col, F.col(day).alias(day), F.lit(1).alias("delta"))
    ends = spans.select(*groups, length_col, F.date_add(F.col("_end"), 1).alias(day),
                        F.lit(-1).alias("delta"))
    return (starts.unionByName(ends)
            .groupBy(*groups, length_col, day).agg(F.sum("delta").alias("delta")))


def active_counts(deltas: DataFrame, targets: DataFrame, groups: Sequence[str], day: str,
                  length_col: str) -> DataFrame:
    """Evaluate coverage at the target days.

    ``targets`` holds ``(*groups, length_col, day)`` rows; returns them with an
    ``active`` count. The running sum is per ``(group, length)`` over the days
    on which coverage changes or is asked for, which is at most a few rows per
    calendar day.
    """
    marks = targets.select(*groups, length_col, day).distinct().withColumn("delta", F.lit(0).cast("long"))
    timeline = deltas.withColumn("delta", F.col("delta").cast("long")).unionByName(marks)
    timeline = timeline.groupBy(*groups, length_col, day).agg(F.sum("delta").alias("delta"))
    w = (Window.partitionBy(*groups, length_col).orderBy(day)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = timeline.withColumn("active", F.sum("delta").over(w)).drop("delta")
    return targets.join(running, [*groups, length_col, day], "left")
