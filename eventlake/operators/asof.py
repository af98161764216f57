"""As-of joins: what was last known before a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.sessionize import time_bucket
from eventlake.session import checkpointed


def with_last_earlier(rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
                      bucket: str = "hour") -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among the earlier rows of the same ``key``.

    ``order`` begins with the time and orders a key's rows fully. Both sides of the join
    are rows of one frame; those that only ask have a null ``value``. The search runs
    inside (key, time bucket), and what the buckets before it knew last comes from one
    row for each bucket, so no task sorts all rows of a busy key.
    """
    keys = [key, "_bucket"]
    df = checkpointed(rows.withColumn("_bucket", time_bucket(order[0], bucket)).withColumn("_value", value))
    place = F.struct(*order)
    last = df.groupBy(*keys).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), place)).alias("_newest"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select(*keys, F.last("_newest", ignorenulls=True).over(before).alias("_carried"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside)).join(last, keys)
            .withColumn(name, F.coalesce("_inside", "_carried")).drop("_bucket", "_value", "_inside", "_carried"))
