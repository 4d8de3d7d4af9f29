"""Synchronize the catalog with the schema documents.

Schema documents are the source of truth for a table's columns. The catalog adds manually curated metadata:
each table's domain and each column's annotation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from merchlake.defaults import TABLE_DESCRIPTIONS
from merchlake.functions.json_text import STRICT_JSON_OPTIONS, is_json
from merchlake.functions.text import null_to_empty
from merchlake.operators.picks import last_per_key
from merchlake.plans.catalog.columns import COLUMN_KEYS
from merchlake.plans.catalog.documents import (
    parse_column_metadata,
    parse_table_metadata,
)
from merchlake.plans.catalog.profiles import DOCUMENTS, document_tables
from merchlake.sources.landed import get_latest_files
from merchlake.sources.output import Output, key_bucket
from merchlake.sources.schemas import REPLICA_TABLES
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

# Table name prefixes used to infer each domain; the first match takes precedence.
DOMAIN_PREFIXES = {
    "user": "user",
    "sku": "sku|stock|adjustment|logistics|bundled",
    "order": "cart|checkout|order|preemptive|purchased",
    "claim": "claim",
    "delivery": "delivery|outgoing|incoming|pickup|location|international|zone|remote",
    "payment": "pg|payment|commission|exchange_rate",
    "coupon": "coupon",
    "partner": "partner|biz_partner|contract|sale_country",
    "product": "mall|artist|product|collection|platform|sold|notice|community",
}
DEFAULT_DOMAIN = "etc"

# The catalog stores one row per table, with its columns in an array, so a sync replaces the table's entire entry.
CATALOG_TABLE = "catalog"
CATALOG_COLUMN_SCHEMA = """struct<
    position: int, column_name: string, short_type: string, annotation: string,
    description: string, nullable: boolean, enum_values: array<string>>"""
CATALOG_SCHEMA = f"""
    table_name string, entry_file_id bigint, sync_cnt int, domain string, columns array<{CATALOG_COLUMN_SCHEMA}>,
    facts struct<description: string, partition_column: string, pk_column: string, row_cnt: bigint>"""

# Upsert precedence: a newer curated entry supersedes all syncs of an older one; each sync supersedes the previous one.
VERSION_COLUMNS = ("entry_file_id", "sync_cnt")


def _parse_latest_entries(files_df: DataFrame) -> DataFrame:
    """Parse each table's latest catalog entry, if valid JSON, into ``entry_file_id``, ``domain`` and ``columns``."""

    def to_column_struct(fields: Column, index: Column) -> Column:
        name, short_type, annotation = (get(fields, i) for i in range(3))
        null_col = lit(None)
        return struct(
            index + 1, name, short_type, annotation, null_col, null_col, null_col
        ).cast(CATALOG_COLUMN_SCHEMA)

    return (
        get_latest_files(
            files_df.withColumnRenamed("subject", "table_name"),
            "catalog_entry",
            ["table_name"],
        )
        .filter(is_json("body"))
        .withColumn(
            "entry",
            from_json("body", "domain string, cols variant", STRICT_JSON_OPTIONS),
        )
        .select(
            "table_name",
            col("file_id").alias("entry_file_id"),
            "entry.domain",
            transform(
                col("entry.cols").try_cast("array<array<string>>"), to_column_struct
            ).alias("columns"),
        )
    )


def _deduplicate_columns(columns_df: DataFrame, *select_exprs: str) -> DataFrame:
    """Deduplicate by table and column name, keeping the row with the highest position."""
    return last_per_key(
        columns_df.selectExpr(*COLUMN_KEYS, "position", *select_exprs),
        COLUMN_KEYS,
        ["position"],
    ).drop("position")


def catalog_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Detect schema drift in the latest documents: added, removed and retyped columns, and columns of new tables.

    Tables without a schema document are skipped, and changes in column order are ignored.
    """
    files_df = read_table(spark, source, "landed_files")
    entries_df = _parse_latest_entries(files_df)
    doc_columns_df = parse_column_metadata(files_df)
    catalog_columns_df = entries_df.select("table_name", inline("columns"))
    old_columns_df = _deduplicate_columns(
        catalog_columns_df, "short_type AS old_type", "annotation", "true AS was_there"
    )
    change_sql = """CASE
        WHEN entry_file_id IS NULL THEN 'new_table'
        WHEN was_there IS NULL THEN 'added'
        WHEN new_type IS NULL THEN 'removed'
        WHEN old_type IS DISTINCT FROM new_type THEN 'retyped'
    END"""
    return (
        _deduplicate_columns(doc_columns_df, "short_type AS new_type")
        .join(old_columns_df, COLUMN_KEYS, "full")
        .join(doc_columns_df.filter("position = 1"), "table_name", "semi")
        .join(entries_df.select("table_name", "entry_file_id"), "table_name", "left")
        .selectExpr(
            *COLUMN_KEYS,
            f"{change_sql} AS change",
            "old_type",
            "new_type",
            "annotation",
        )
        .filter("change IS NOT NULL")
    )


def catalog_sync(
    spark: SparkSession, source: Source, *, out: str | None = None
) -> DataFrame:
    """Merge the latest schema documents into the stored catalog and return it with one row per column.

    A documented table takes its columns, types, descriptions and enum values from the document, and keeps its
    domain and the annotations of the remaining columns. A new table's domain is inferred from its name. Other
    tables are unchanged.
    """
    output = Output(spark, out)
    files_df = read_table(spark, source, "landed_files")
    _store(output, _parse_latest_entries(files_df).withColumn("sync_cnt", lit(0)))
    columns_df = _sync_catalog(output, files_df).select(
        "table_name", "domain", inline("columns")
    )
    return columns_df.select(
        "table_name", "domain", "position", "column_name", "short_type", "annotation"
    )


def tables_to_catalog(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    tables: Sequence[str] = REPLICA_TABLES,
    descriptions: Mapping[str, str] = TABLE_DESCRIPTIONS,
) -> DataFrame:
    """Write schema documents for the given tables, merge them into the stored catalog, and return the catalog.

    The catalog is updated only from the written documents, as with externally supplied ones. Existing annotations
    and other tables are preserved. A table that fails is reported and does not stop the others.
    """
    output = Output(spark, out)
    _, documented_tables = document_tables(source, output, tables, descriptions)
    # Read the whole directory, because Spark would interpret individual file names as glob patterns.
    documents_df = spark.read.text(output.path(DOCUMENTS), wholetext=True).select(
        lit(0).alias("file_id"),
        lit("schema_doc").alias("kind"),
        regexp_extract("value", r"(?d)^# (.*)", 1).alias("subject"),
        col("value").alias("body"),
    )
    catalog_df = _sync_catalog(
        output, documents_df.filter(col("subject").isin(documented_tables))
    )
    return catalog_df.withColumn("column", explode("columns")).select(
        "table_name",
        *(f"facts.{name}" for name in ("description", "partition_column", "pk_column")),
        "domain",
        "facts.row_cnt",
        *(
            f"column.{name}"
            for name in (
                "position",
                "column_name",
                "short_type",
                "nullable",
                "enum_values",
            )
        ),
    )


def _store(output: Output, entries_df: DataFrame) -> None:
    conformed_df = entries_df.to(StructType.fromDDL(CATALOG_SCHEMA))
    output.upsert(
        CATALOG_TABLE,
        conformed_df.withColumn("bucket", key_bucket("table_name")),
        ["table_name"],
        VERSION_COLUMNS,
        "bucket",
    )


def _sync_catalog(output: Output, files_df: DataFrame) -> DataFrame:
    """Merge the schema documents in ``files_df`` into the stored catalog and return the updated catalog."""
    output.finish_merge(
        CATALOG_TABLE, StructType.fromDDL(f"{CATALOG_SCHEMA}, bucket bigint"), "bucket"
    )
    with working_folder(output.spark) as scratch:
        updates_df = materialize(
            _build_catalog_updates(
                output.read(CATALOG_TABLE, CATALOG_SCHEMA), files_df
            ),
            scratch,
        )
        counts = updates_df.selectExpr(
            "count_if(NOT is_new) AS synced_tables", "count_if(is_new) AS new_tables"
        ).first()
        _store(output, updates_df.filter("has_changed"))
    output.report("catalog_sync", **counts.asDict())
    return output.read(CATALOG_TABLE, CATALOG_SCHEMA)


def _build_catalog_updates(catalog_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build the updated catalog row per documented table. Each column array is bounded by the size of one document."""
    annotations_df = _deduplicate_columns(
        catalog_df.select("table_name", inline("columns")), "annotation"
    )
    column_struct = struct(
        "position",
        "column_name",
        "short_type",
        "annotation",
        "description",
        "nullable",
        "enum_values",
    )
    is_new = col("sync_cnt").isNull()
    return (
        parse_column_metadata(files_df)
        .join(annotations_df, COLUMN_KEYS, "left")
        .withColumn("annotation", null_to_empty("annotation"))
        .groupBy("table_name")
        .agg(sort_array(collect_list(column_struct)).alias("columns"))
        .join(parse_table_metadata(files_df), "table_name")
        .join(
            catalog_df.withColumnsRenamed(
                {"columns": "columns_before", "facts": "facts_before"}
            ),
            "table_name",
            "left",
        )
        .select(
            "table_name",
            "entry_file_id",
            when(is_new, _infer_domain_from_name())
            .otherwise(col("domain"))
            .alias("domain"),
            "facts",
            "columns",
            expr("zeroifnull(sync_cnt) + 1 AS sync_cnt"),
            is_new.alias("is_new"),
            expr(
                "columns IS DISTINCT FROM columns_before OR facts IS DISTINCT FROM facts_before AS has_changed"
            ),
        )
    )


def _infer_domain_from_name() -> Column:
    table_name = lower("table_name")
    matches = (
        when(table_name.rlike(f"^({prefixes})"), domain)
        for domain, prefixes in DOMAIN_PREFIXES.items()
    )
    return coalesce(*matches, lit(DEFAULT_DOMAIN))
