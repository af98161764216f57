"""Exact order statistics per group without collecting a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median",
                 count_out: str = "n", bin_width: float = 1.0) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the
    two middle values for an even count. NULL values are ignored.

    The search runs in two levels so that no task holds a whole group:

    1. values are counted per ``(group, value)`` (a map-side partial
       aggregation), then per ``(group, bin)`` with bins of ``bin_width``; a
       running sum over each group's bins finds the bin holding each middle rank;
    2. only the values of those (at most two) bins per group are ranked, with a
       window over ``(group, bin)``.

    With values of bounded precision (here microseconds), a bin of one second
    holds at most a million distinct values, whatever the group's size.
    """
    g = list(groups)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*g, value).agg(F.count("*").alias("_c"))
               .withColumn("_bin", F.floor(F.col(value) / bin_width)))
    bins = counted.groupBy(*g, "_bin").agg(F.sum("_c").alias("_bc"))
    w_bins = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    bins = (bins.withColumn("_n", F.sum("_bc").over(Window.partitionBy(*g)))
            .withColumn("_cum", F.sum("_bc").over(w_bins)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    # One row per (group, middle rank): the bin holding it and the rank inside the bin.
    targets = (bins.select(*g, "_bin", "_bc", "_cum", "_n",
                           F.explode(F.array(lo, hi)).alias("_k"))
               .where((F.col("_cum") - F.col("_bc") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
               .select(*g, "_bin", "_n", "_k", (F.col("_k") - (F.col("_cum") - F.col("_bc"))).alias("_r")))
    target_bins = targets.select(*g, "_bin").distinct()
    inside = counted.join(target_bins, [*g, "_bin"], "left_semi")
    w_in = Window.partitionBy(*g, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    ranked = inside.withColumn("_cum_in", F.sum("_c").over(w_in))
    picked = (targets.join(ranked, [*g, "_bin"])
              .where((F.col("_cum_in") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum_in")))
              .select(*g, "_n", "_k", F.col(value).alias("_v")))
    return (picked.groupBy(*g)
            .agg(F.max("_n").alias(count_out),
                 (F.sum("_v") / F.count("_v")).cast("double").alias(out))
            .select(*g, count_out, out))
