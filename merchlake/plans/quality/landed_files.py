"""Validate files landed from external sources before downstream reports use them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_count,
    size,
    struct,
    to_json,
    when,
)

from merchlake.functions.json_text import is_json, parse_records
from merchlake.operators.skew import find_hot_keys
from merchlake.plans.catalog.documents import COLUMN_ROW_PATTERN
from merchlake.plans.stock.adjustments import COLUMNS as ADJUSTMENT_COLUMNS
from merchlake.plans.weekly.articles import ITEMS_PATH
from merchlake.plans.weekly.exports import NAME_COLUMNS, NUMERIC_COLUMN_PARSERS
from merchlake.plans.weekly.search import POINTS_PATH
from merchlake.sources.landed import parse_header_fields
from merchlake.sources.scratch import materialize
from merchlake.sources.tables import Source, read_table

# Key columns for each file kind. A newer file supersedes one with the same key, except for paginated CSV files.
KEY_COLUMNS_BY_KIND = {
    **dict.fromkeys(("trend", "news", "board"), ("subject", "week_start")),
    **dict.fromkeys(("schema_doc", "catalog_entry"), ("subject",)),
    "product_csv": ("week_start",),
    "adjustment_csv": (),
}

# Path to the record array for each JSON file kind.
RECORD_LIST_PATHS = {
    "trend": POINTS_PATH,
    "news": ITEMS_PATH,
    "board": ITEMS_PATH,
    "catalog_entry": ("cols",),
}
CSV_HEADERS = {
    "product_csv": [*NAME_COLUMNS, *NUMERIC_COLUMN_PARSERS],
    "adjustment_csv": ADJUSTMENT_COLUMNS,
}


def landed_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each landed file's copy count, validation result, record count and superseding file.

    ``finding`` is the first match among ``unknown_kind``, ``no_key``, ``empty``, ``invalid_json``,
    ``no_list``, ``column_missing`` and ``header_differs``, or ``ok`` if none applies. File bodies are validated
    in the scan stage and never shuffled.
    """
    has_key = _select_by_kind(
        {
            kind: concat(lit(""), *key_columns).isNotNull()
            for kind, key_columns in KEY_COLUMNS_BY_KIND.items()
        }
    )
    key = _select_by_kind(
        {
            kind: to_json(struct("kind", *KEY_COLUMNS_BY_KIND[kind]))
            for kind in KEY_COLUMNS_BY_KIND
            if kind not in CSV_HEADERS
        }
    )
    finding = (
        when(has_key.isNull(), "unknown_kind")
        .when(~has_key, "no_key")
        .when(col("body").isNull() | (col("body") == ""), "empty")
        .otherwise(coalesce(_detect_body_error(), lit("ok")))
    )
    files = materialize(
        read_table(spark, source, "landed_files")
        .withColumn("record_cnt", _count_records())
        .groupBy(
            "file_id",
            "kind",
            finding.alias("finding"),
            "record_cnt",
            when(has_key, key).alias("key"),
        )
        .agg(count("*").alias("copy_cnt"))
    )
    latest_file_ids = files.groupBy("key").agg(F.max("file_id").alias("newest"))
    return (
        find_hot_keys(files, "key", ["file_id"])
        .join(files, latest_file_ids, "left")
        .withColumn(
            "record_cnt", when(col("finding") == "ok", col("record_cnt")).cast("bigint")
        )
        .selectExpr(
            "file_id",
            "kind",
            "copy_cnt",
            "finding",
            "record_cnt",
            "nullif(newest, file_id) AS replaced_by",
        )
    )


def _select_by_kind(exprs_by_kind: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def _count_records() -> Column:
    """Count the records in a file body; null if a JSON body is invalid or lacks its record array."""
    json_counts = {
        kind: array_size(parse_records("body", path))
        for kind, path in RECORD_LIST_PATHS.items()
    }
    csv_row_count = regexp_count("body", lit(r"\n[^\S\n]*+\S"))
    schema_column_count = regexp_count("body", lit(COLUMN_ROW_PATTERN))
    return _select_by_kind(
        json_counts
        | dict.fromkeys(CSV_HEADERS, csv_row_count)
        | {"schema_doc": schema_column_count}
    )


def _detect_body_error() -> Column:
    def detect_header_error(expected_header: Column) -> Column:
        has_missing_columns = (
            size(array_except(expected_header, parse_header_fields("body"))) > 0
        )
        return when(has_missing_columns, "column_missing").when(
            parse_header_fields("body") != expected_header, "header_differs"
        )

    json_error = when(
        col("record_cnt").isNull(),
        when(is_json("body"), "no_list").otherwise("invalid_json"),
    )
    csv_errors = {
        kind: detect_header_error(lit(header)) for kind, header in CSV_HEADERS.items()
    }
    return _select_by_kind(dict.fromkeys(RECORD_LIST_PATHS, json_error) | csv_errors)
