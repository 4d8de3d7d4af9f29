"""Read and parse external files stored as text in the ``landed_files`` table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    from_csv,
    length,
    lit,
    map_from_arrays,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from merchlake.sources.output import Output

QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def get_latest_files(files: DataFrame, kind: str, key_cols: Sequence[str]) -> DataFrame:
    """Return the ``file_id`` and ``body`` of the latest file of a kind per key, skipping keys that contain nulls."""
    return (
        files.filter(col("kind") == kind)
        .dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.max("file_id").alias("file_id"), max_by("body", "file_id").alias("body"))
    )


def parse_csv_lines(
    files: DataFrame, kind: str, columns: Sequence[str], by_name: bool = False
) -> DataFrame:
    """Deduplicate the CSV files of a kind and parse them into one row per data line.

    ``cells`` holds the line's ``columns`` as strings, null where empty, and ``well_formed`` indicates whether the
    field count matches. ``line_no`` starts at 1 after the header and counts blank lines. The header itself is
    returned as a row only if it does not exactly match ``columns``.

    With ``by_name``, column positions and the expected field count come from each file's header. Names are unquoted
    and matched exactly. Unknown columns are ignored, missing columns are null, and the last occurrence of a
    duplicate name is used.
    """
    bodies = (
        files.filter(col("kind") == kind)
        .select("file_id", "week_start", "body")
        .distinct()
    )
    return (
        _parse_fields_by_name(bodies, columns)
        if by_name
        else _parse_fields_by_position(bodies, columns)
    )


def _parse_fields_by_position(bodies: DataFrame, columns: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in (*columns, "_malformed"))
    options = {"escape": '"', "columnNameOfCorruptRecord": "_malformed"}
    return (
        _explode_non_blank_lines(bodies)
        .filter(
            (col("line_no") > 0) | (parse_header_fields("line") != lit(list(columns)))
        )
        .withColumn("cells", _block_filter_pushdown(from_csv("line", schema, options)))
        .withColumn("well_formed", col("cells._malformed").isNull())
    )


def _parse_fields_by_name(bodies: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Search the reversed header to get the negative index of each name's last occurrence; null if it is missing.
    positions = (
        -nullif(array_position(reverse("header"), name), lit(0)).cast("int")
        for name in columns
    )
    fields = (
        nullif(try_element_at("texts", col("places")[name]), lit("")).alias(name)
        for name in columns
    )
    return (
        bodies.withColumn("header", _split_csv_fields(_extract_first_line("body")))
        .withColumns(
            {
                "width": size("header"),
                "places": map_from_arrays(lit(list(columns)), array(*positions)),
            }
        )
        .transform(_explode_non_blank_lines)
        .filter("line_no > 0")
        .withColumn("texts", _block_filter_pushdown(_split_csv_fields(col("line"))))
        .withColumns(
            {"cells": struct(*fields), "well_formed": size("texts") == col("width")}
        )
        .drop("header", "width", "places", "texts")
    )


def _explode_non_blank_lines(bodies: DataFrame) -> DataFrame:
    lines = bodies.select(
        "*", posexplode(split("body", r"\r?\n")).alias("line_no", "line")
    )
    return lines.drop("body").filter(col("line").rlike(r"\S"))


def _block_filter_pushdown(value: Column) -> Column:
    """Block filter pushdown with an explode, so a line is parsed once rather than again for each filtered field."""
    return explode(array(value))


def _split_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields. Fields with malformed quoting are left unchanged."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"^{QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    return transform(
        regexp_extract_all(
            concat(line, lit(",")), lit(f"({QUOTED_FIELD_PATTERN}|[^,]*+),")
        ),
        unquote_field,
    )


def _extract_first_line(body_col: str) -> Column:
    return regexp_replace(substring_index(body_col, "\n", 1), r"^\uFEFF|\r\z", "")


def parse_header_fields(body_col: str) -> Column:
    """Split a CSV file's first line into raw fields, stripping the byte-order mark and line ending."""
    return split(_extract_first_line(body_col), ",")


def detect_layout_error() -> Column:
    """Return the header or field-count error for a `parse_csv_lines` row, as a chainable ``when`` expression."""
    return when(col("line_no") == 0, "header differs").when(
        ~col("well_formed"), "wrong number of cells"
    )


def quarantine_bad_lines(output: Output, name: str, lines: DataFrame) -> DataFrame:
    """Append lines with a non-null ``problem`` to the ``<name>_quarantine`` table, and return the valid lines."""
    invalid_df = lines.filter("problem IS NOT NULL").selectExpr(
        "file_id", "line_no", "problem AS reason", "line"
    )
    output.append_new(f"{name}_quarantine", invalid_df, ["file_id", "line_no"])
    return lines.filter("problem IS NULL").drop("line", "problem")
