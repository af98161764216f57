"""Aligning staged feed files to a fixed bronze schema.

Files are matched to the bronze schema by column name, ignoring case. A column
missing from a file becomes NULL, an extra column is dropped, and a value that
cannot be converted to the bronze type becomes NULL and is counted as rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REJECTED_VALUES = "_rejected_values"


def align_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` with exactly ``target``'s columns, plus a per-row count of values
    that were present but could not be converted (``_rejected_values``)."""
    by_name = {f.name.lower(): f for f in df.schema.fields}
    cols: list[Column] = []
    rejects: list[Column] = []
    for field in target.fields:
        src = by_name.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{src.name}`")
        if src.dataType == field.dataType:
            cols.append(value.alias(field.name))
            continue
        converted = value.try_cast(field.dataType)
        cols.append(converted.alias(field.name))
        rejects.append(F.when(value.isNotNull() & converted.isNull(), 1).otherwise(0))
    count = sum(rejects[1:], rejects[0]) if rejects else F.lit(0)
    return df.select(*cols, count.cast("long").alias(REJECTED_VALUES))
