"""Access to JSON property documents stored as text.

Documents are parsed once into a VARIANT with ``try_parse_json``: text that is
not valid JSON, is empty, or repeats a key becomes NULL, so every value read from
it is NULL too. Keys are matched exactly (case-sensitive) through the quoted path
form ``$["key"]``, which also handles keys with spaces and brackets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_END = "~end~"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# What comes before a number, with strings as a whole, and the number.
_NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Only such numbers can be written in another way than a VARIANT prints them.
_REWRITTEN = r"[0-9][.eE]|-0|[0-9]{19}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_doc(text) -> Column:
    """VARIANT of a JSON text column; NULL for NULL, malformed or repeated-key text.

    The parser alone would accept text that goes on after the JSON value. So the
    text is read as the first element of an array that ends with a marker: only
    if exactly the marker follows was it a single value.
    """
    read = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))
    single = ((F.try_variant_get(read, "$[1]", "string") == _END)
              & F.try_variant_get(read, "$[2]", "variant").isNull())
    return F.when(single, F.try_variant_get(read, "$[0]", "variant"))


def key_path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def prop_value(doc, key: str) -> Column:
    """The raw VARIANT value of a top-level key (NULL when absent)."""
    return F.try_variant_get(_col(doc), key_path(key), "variant")


def prop_type(doc, key: str) -> Column:
    """Type name of a top-level value, e.g. BIGINT, DECIMAL(2,1), DOUBLE, STRING,
    BOOLEAN, OBJECT<...>, ARRAY<...>, VOID (JSON null); NULL when absent."""
    return F.schema_of_variant(prop_value(doc, key))


def prop_string(doc, key: str) -> Column:
    """A top-level value as text: strings unquoted and unchanged, numbers and
    booleans as their JSON text, objects and arrays as JSON; JSON null gives NULL."""
    return F.try_variant_get(_col(doc), key_path(key), "string")


def parse_texts(text) -> Column:
    """A JSON text column parsed for :func:`prop_text`."""
    text = _col(text)
    quoted = F.when(text.rlike(_REWRITTEN), F.regexp_replace(text, _NUMBER, r'$1"$2"'))
    return F.struct(parse_doc(text).alias("doc"), F.try_parse_json(quoted).alias("quoted"))


def prop_text(parsed: Column, key: str) -> Column:
    """As :func:`prop_string`, with a number exactly as it is written, such as ``1.50`` or ``1e3``."""
    doc = parsed["doc"]
    written = F.when(is_number(prop_type(doc, key)), prop_string(parsed["quoted"], key))
    return F.coalesce(written, prop_string(doc, key))


def is_number(type_name) -> Column:
    """Whether a type name, as :func:`prop_type` gives it, is that of a JSON number."""
    t = _col(type_name)
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def value_kind(value) -> Column:
    """'integer' (no fractional part), 'fraction', 'string', 'boolean', 'object', 'array' or 'null'."""
    v = _col(value)
    t = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double")
    return (F.when(F.is_variant_null(v), F.lit("null"))
            .when(is_number(t) & (as_double % 1 == 0), F.lit("integer"))
            .when(is_number(t), F.lit("fraction"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lower(t)))


def prop_integer(doc, key: str) -> Column:
    """A top-level value as an integer.

    JSON integers and integer text give that integer; JSON numbers with a
    fraction round half away from zero; anything else (other text, booleans,
    objects, arrays, null, out-of-range values) gives NULL.
    """
    t = prop_type(doc, key)
    value = prop_value(doc, key)
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    as_number = F.try_variant_get(value, "$", "decimal(38,0)").try_cast("bigint")
    text = F.try_variant_get(value, "$", "string")
    as_text = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    return (F.when(numeric, as_number)
            .when(t == "STRING", as_text))


def prop_kind(doc, key: str) -> Column:
    """Classify a top-level value: 'absent', 'null', 'integer', 'fraction',
    'string' or 'other' (booleans, objects, arrays). A number whose fractional
    part is zero (``3.0``, ``1e3``) counts as an integer."""
    t = prop_type(doc, key)
    value = prop_value(doc, key)
    as_double = F.try_variant_get(value, "$", "double")
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return (F.when(t.isNull(), F.lit("absent"))
            .when(t == "VOID", F.lit("null"))
            .when(t.isin(*_INTEGER_TYPES), F.lit("integer"))
            .when(numeric & (as_double == F.floor(as_double)), F.lit("integer"))
            .when(numeric, F.lit("fraction"))
            .when(t == "STRING", F.lit("string"))
            .otherwise(F.lit("other")))
