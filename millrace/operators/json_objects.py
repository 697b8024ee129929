"""Strict parsing of JSON objects with Spark's built-in JSON reader."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    element_at,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    substring,
    transform,
    when,
)

from millrace.functions.values import prevent_inlining

STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The wrapper's field name and sentinel value. It is random so that input cannot spoof the wrapper.
_SENTINEL_FIELD = f"items_{secrets.token_hex(8)}"

# Matches a JSON string literal, capturing everything after the opening quote as group 1.
STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'

# Maps a value's first character to its JSON type, once strings are prefixed with "s".
JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def with_json_object(
    df: DataFrame, name: str, text: Column, dtype: str, field: str
) -> DataFrame:
    """Parse ``text`` as the struct or map type ``dtype`` and add it as the column ``name``.

    The column is null unless the text is exactly one standard JSON object. ``from_json`` alone
    stops after the first value and returns partial results for malformed input. The text is
    therefore wrapped in an array and followed by a sentinel object, which parses as the second and
    last element only if the text is well-formed, non-empty and has no trailing content.

    Args:
        field: Any string field of ``dtype``, used to hold the sentinel value.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        lit(f',{{"{field}":"{_SENTINEL_FIELD}"}}]}}'),
    )
    schema = f"{_SENTINEL_FIELD} array<{dtype}>, corrupt string"
    items = col(name)[_SENTINEL_FIELD]
    has_sentinel = (size(items) == 2) & (get(items, 1)[field] == _SENTINEL_FIELD)
    parsed = df.withColumn(
        name, prevent_inlining(from_json(wrapped, schema, STANDARD_JSON))
    )
    return parsed.withColumn(
        name, when(col(name)["corrupt"].isNull() & has_sentinel, get(items, 0))
    )


def if_json_string(value: Column, field: str, text: Column) -> Column:
    """Return ``value`` if its source ``field`` in the JSON object ``text`` is a string, else null.

    Only the rare values that could also be a number, boolean, array or object need reparsing.
    """
    first_char_codes = map(ord, '"-0123456789[{')
    is_ambiguous = F.ascii(value).isin(*first_char_codes) | value.isin("true", "false")
    marked_value = from_json(_mark_strings(text), f"s{field} string")[f"s{field}"]
    return when(value.isNull() | ~is_ambiguous | marked_value.startswith("s"), value)


def explode_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per top-level JSON field, with its ``field_name`` and ``json_type``.

    Duplicate field names within an object resolve to the last occurrence.
    """
    parsed = with_json_object(
        df, "fields", _mark_strings(text), "map<string,string>", "seal"
    )
    names = map_keys("fields")
    entries = map_entries("fields")
    last_entries = transform(
        array_distinct(names),
        lambda name: element_at(
            entries, -array_position(reverse(names), name).cast("int")
        ),
    )
    has_duplicates = size(array_distinct(names)) < size(names)
    deduplicated_entries = when(has_duplicates, last_entries).otherwise(entries)
    fields = parsed.select(*df.columns, explode(deduplicated_entries).alias("field"))
    first_char = substring("field.value", 1, 1)
    json_type = when(first_char.isNull(), "null")
    for char, type_name in JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == char, type_name)
    return fields.select(
        *df.columns,
        substr("field.key", lit(2)).alias("field_name"),
        json_type.otherwise("number").alias("json_type"),
    )


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with "s", since Spark parses "5" and 5 to the same string."""
    return regexp_replace(text, STRING_LITERAL, '"s$1')
