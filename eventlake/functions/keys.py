"""Deterministic surrogate keys.

``hash_key(a, b, ...)`` gives a 64-bit key for an ordered tuple of values:

1. each value is written as ``<character count>:<text>``, or ``N`` when NULL;
2. the parts are joined with ``|``;
3. the first 15 hex digits (60 bits) of the MD5 of that text are read as a bigint.

The length prefix makes the encoding injective, so ``('a', NULL)`` and
``(NULL, 'a')`` differ and NULL gets a key of its own. The same text is easy to
compute in any SQL engine (``md5`` plus a hex-to-integer cast), which keeps keys
stable across engines and reruns. Everything is a built-in expression and stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_encoding(*cols) -> Column:
    parts = []
    for c in cols:
        s = _as_col(c).cast("string")
        parts.append(F.when(s.isNull(), F.lit("N"))
                     .otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def hash_key(*cols) -> Column:
    """60-bit surrogate key of an ordered tuple of values (never NULL)."""
    digest = F.md5(key_encoding(*cols))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def md5_digest(*cols) -> Column:
    """Lower-case hex MD5 of the plain concatenation; NULL if any part is NULL."""
    return F.md5(F.concat(*[_as_col(c) for c in cols]))

