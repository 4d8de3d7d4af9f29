"""Parse landed schema documents into DataFrames."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
)

from merchlake.functions.text import null_to_empty, strip
from merchlake.plans.catalog.markdown import (
    ENUM_HEADING,
    NULL_NOTES,
    TABLE_METADATA_PREFIXES,
)
from merchlake.plans.catalog.values import MAX_ENUM_VALUE_LENGTH
from merchlake.sources.landed import get_latest_files
from merchlake.sources.tables import Source, read_table

# Maps keywords in a documented type to the catalog's short types. The first matching entry takes precedence.
SHORT_TYPES = {
    "TIMESTAMP": "ts",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "bool",
    "JSON": "json",
}
DEFAULT_SHORT_TYPE = "varchar"

COLUMN_ROW_PATTERN = r"(?md)^\| `.*"
CELL_DELIMITER_PATTERN = r"(?<!\\)\|"
ENUM_SECTION_PATTERN = rf"(?s){re.escape(ENUM_HEADING)}(.*?)(?:\n\*\*|\n##|\z)"
TIMESTAMP_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"


def _get_latest_documents(files_df: DataFrame) -> DataFrame:
    return get_latest_files(
        files_df.withColumnRenamed("subject", "table_name"),
        "schema_doc",
        ["table_name"],
    )


def parse_table_metadata(files_df: DataFrame) -> DataFrame:
    """Parse the `TABLE_METADATA_PREFIXES` fields of each table's latest document into a ``facts`` struct.

    Missing fields are null.
    """
    patterns = {
        field: lit(f"(?md)(?<=^{prefix}).*")
        for field, prefix in TABLE_METADATA_PREFIXES.items()
    }
    metadata = struct(
        *(
            regexp_substr("body", pattern).alias(field)
            for field, pattern in patterns.items()
        )
    )
    row_cnt = replace(metadata["row_cnt"], lit(",")).try_cast("bigint")
    return _get_latest_documents(files_df).select(
        "table_name", metadata.withField("row_cnt", row_cnt).alias("facts")
    )


def parse_column_metadata(files_df: DataFrame) -> DataFrame:
    """Return the same rows as `schema_doc_columns`, plus each column's ``description``."""
    latest_docs_df = _get_latest_documents(files_df)
    documented_type = upper(get("cells", 2))
    type_cases = (
        when(documented_type.contains(keyword), short_type)
        for keyword, short_type in SHORT_TYPES.items()
    )
    null_note_pattern = "|".join(map(re.escape, NULL_NOTES.values()))
    return (
        latest_docs_df.withColumn(
            "code_lines", split(regexp_extract("body", ENUM_SECTION_PATTERN, 1), "\n")
        )
        .select(
            "table_name",
            "code_lines",
            posexplode(regexp_extract_all("body", lit(COLUMN_ROW_PATTERN), 0)),
        )
        .withColumn("cells", split("col", CELL_DELIMITER_PATTERN))
        .withColumn("column_name", replace(strip(get("cells", 1)), lit("`")))
        .withColumn("description", null_to_empty(get("cells", 4)))
        .select(
            "table_name",
            (col("pos") + 1).alias("position"),
            "column_name",
            coalesce(*type_cases, lit(DEFAULT_SHORT_TYPE)).alias("short_type"),
            col("description").rlike(null_note_pattern).alias("nullable"),
            _extract_enum_values().alias("enum_values"),
            strip(regexp_replace("description", null_note_pattern, "")).alias(
                "description"
            ),
        )
    )


def _extract_enum_values() -> Column:
    prefix = concat(lit("- `"), "column_name", lit("`: "))
    enum_line = try_element_at(
        F.filter("code_lines", lambda line: line.startswith(prefix)), lit(-1)
    )
    values = transform(
        split(null_to_empty(substr(enum_line, length(prefix) + 1)), " / "), strip
    )
    return F.filter(
        values,
        lambda value: length(value).between(1, MAX_ENUM_VALUE_LENGTH)
        & ~value.rlike(TIMESTAMP_PREFIX_PATTERN),
    )


def schema_doc_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per column in each table's latest schema document, with its type and enum values.

    Timestamps and values longer than `MAX_ENUM_VALUE_LENGTH` are excluded from the enum values.
    """
    return parse_column_metadata(read_table(spark, source, "landed_files")).drop(
        "description"
    )
