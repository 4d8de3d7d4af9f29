"""Strict JSON parsing for string columns.

Spark's JSON functions are permissive: they accept single quotes, ignore trailing content and return partial
results on error. These helpers accept a document only if it is entirely valid. Declare fields of unknown type
as ``variant`` and read them with `scalar_to_string` or `number`, so a type mismatch in one field does not affect
the others. Variants reject objects with duplicate keys, so declare the enclosing objects as structs,
and parse arrays with `parse_records`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    startswith,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 captures everything up to the next number outside a string; group 2 captures that number.
UNQUOTED_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def is_json(text: Column | str) -> Column:
    """Check whether the entire string is a single valid JSON value; false for null."""
    # An object can be validated by skipping its contents, which is much faster than parsing it as a string.
    return when(startswith(text, lit("{")), _is_single_object(text)).otherwise(
        _is_single_value(text)
    )


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse a JSON object into a struct, returning null unless the entire string is valid."""
    return when(_is_single_object(text), from_json(text, schema, STRICT_JSON_OPTIONS))


def parse_records(
    document: Column | str, path: Sequence[str], schema: str | None = None
) -> Column:
    """Parse an array in a JSON object element by element; null if the document is invalid or the array is missing.

    The first key in ``path`` selects an array, and each further key selects an array in the first element of the
    previous one. Objects are parsed with ``schema`` if given, or kept as JSON strings; other elements become null.
    A bad element does not affect the others, and duplicate keys resolve to the last value.
    """
    object_strings = when(
        _is_single_object(document), _extract_object_strings(document, *path)
    )
    return (
        transform(
            object_strings, lambda text: from_json(text, schema, STRICT_JSON_OPTIONS)
        )
        if schema
        else object_strings
    )


def _extract_object_strings(
    parent_json: Column | str, key: str, *nested_keys: str
) -> Column:
    def parse_string_array(text: Column | str) -> Column:
        return from_json(text, f"`{key}` array<string>", STRICT_JSON_OPTIONS)[key]

    def keep_if_object(text: Column, masked_text: Column) -> Column:
        return when(
            masked_text.startswith("{") & masked_text.contains('"')
            | (masked_text == "{}"),
            text,
        )

    # A stringified object parses just like a real one. After masking escaped quotes, only the real one contains quotes.
    masked_json = parent_json
    for escape in ("\\\\", '\\"', "\\u0022"):
        masked_json = replace(masked_json, lit(escape), lit("_"))
    objects = zip_with(
        parse_string_array(parent_json), parse_string_array(masked_json), keep_if_object
    )
    if not nested_keys:
        return objects
    return get(
        transform(
            F.slice(objects, 1, 1),
            lambda first: _extract_object_strings(first, *nested_keys),
        ),
        0,
    )


def _is_single_object(text: Column | str) -> Column:
    sentinel = concat(lit('{"_mark":'), _make_sentinel(text), lit("}"))
    return _parse_with_sentinel(text, sentinel, "struct<_mark: string>")[
        "_mark"
    ].eqNullSafe(_make_sentinel(text))


def _is_single_value(text: Column | str) -> Column:
    return _parse_with_sentinel(text, _make_sentinel(text), "string").eqNullSafe(
        _make_sentinel(text)
    )


def _parse_with_sentinel(
    text: Column | str, sentinel: Column, json_type: str
) -> Column:
    """Return the second element of ``[text, sentinel]``, which is the sentinel only if ``text`` is exactly one value."""
    array_json = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(from_json(array_json, f"array<{json_type}>", STRICT_JSON_OPTIONS), 1)


def _make_sentinel(text: Column | str) -> Column:
    # The input could spoof a fixed sentinel and close the array itself, but it cannot contain its own hash.
    return xxhash64(text).cast("string")


def field(value: Column, path: str) -> Column:
    """Return the variant at a path such as ``$.name``, or null if it is missing."""
    return try_variant_get(value, path, "variant")


def get_array_elements(value: Column, path: str = "$") -> Column:
    """Return the JSON array at ``path`` as an array of variants, or null if there is no array."""
    return try_variant_get(value, path, "array<variant>")


def scalar_to_string(value: Column) -> Column:
    """Cast a JSON string, number or boolean to a string; null for objects, arrays and JSON null."""
    is_container = substring_index(schema_of_variant(value), "<", 1).isin(
        "OBJECT", "ARRAY"
    )
    return when(~is_container, value.try_cast("string"))


def scalar_to_raw_string(value: Column, document: Column | str, path: str) -> Column:
    """Like `scalar_to_string`, but preserve the original number formatting (``1.50``, ``1e3``), which parsing loses.

    ``value`` is the variant at ``path`` in ``document``. Only rows where it is a number are re-parsed.
    """
    raw_number = get_json_object(
        regexp_replace(document, UNQUOTED_NUMBER_PATTERN, '$1"$2"'), path
    )
    is_string_or_boolean = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(is_string_or_boolean, value.try_cast("string")).when(
        _is_number(value), raw_number
    )


def number(value: Column) -> Column:
    """Cast a JSON number to double; null for anything else, including quoted numbers."""
    return when(_is_number(value), value.try_cast("double"))


def variant_to_long(value: Column) -> Column:
    """Cast a JSON integer to bigint; null for anything else."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _is_number(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def top_level_keys(text: Column) -> Column:
    """Return the distinct keys of a JSON object, or of an array's first element if it is an object; otherwise null."""
    object_json = when(
        text.rlike(r"^\s*\[\s*\{"), get_json_object(text, "$[0]")
    ).otherwise(text)
    return when(is_json(text), array_distinct(json_object_keys(object_json)))
