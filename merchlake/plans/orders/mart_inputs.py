"""Per-day digests of the mart's source rows, used to detect which days need rebuilding.

Change detection has two steps. A file listing identifies the loads whose files changed, and only those are read.
Their row hashes are then summed by the day each row affects. Compacting or re-exporting files therefore leaves
the digests unchanged, and a corrected row changes only the digest of its own day.

Master records are undated, and some change daily. The same pass therefore records the artists, projects and
countries each day references, and that day's digest includes only the values the mart looks up for them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    explode,
    isnull,
    lit,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from merchlake.functions.days import load_day
from merchlake.operators.frames import union_by_name
from merchlake.plans.orders.book import SALES_TABLES, OrderMartInputs
from merchlake.plans.orders.master_data import (
    artist_partner_names,
    project_business_models,
)
from merchlake.sources.loads import LoadSummaries
from merchlake.sources.output import Output
from merchlake.sources.tables import Source

MART_INPUTS = "_order_mart_sources"
INPUT_COLUMNS = "day string, reference string, digest decimal(38,0)"
DATED_TABLES = (*SALES_TABLES, "claim_line_ro")
MASTER = "master_ro"

# Master data lookup keys per table, mapped to the record kind they reference.
MASTER_REFERENCES = {
    "payment_ro": {"user_country": "country"},
    "order_line_ro": {
        "artist_id": "artist",
        "project_id": "project",
        "receiver_country": "country",
    },
}

# Sentinel reference that marks the digest of a day's own source rows.
NO_REFERENCE = ""

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def compute_input_digests(source: Source, output: Output) -> dict[str, str]:
    """Return input digests keyed by ISO date. Days without payments are omitted, as they never have mart rows."""
    summaries = LoadSummaries(
        output, MART_INPUTS, INPUT_COLUMNS, _summarize_daily_inputs
    )
    summaries.refresh(source, DATED_TABLES)
    daily_summaries = summaries.read().dropna(subset="day")
    is_source_digest = col("reference") == NO_REFERENCE
    references = (
        daily_summaries.filter(~is_source_digest)
        .select(lit(MASTER).alias("table_name"), "day", "reference")
        .distinct()
    )
    master_digests = references.join(
        _compute_master_digests(output.spark, source), "reference"
    )
    # One row per table and day.
    totals = (
        union_by_name([daily_summaries.filter(is_source_digest), master_digests])
        .groupBy("table_name", "day")
        .sum("digest")
        .collect()
    )
    digests = {(table, day): digest for table, day, digest in totals}
    return {
        day: " ".join(
            str(digests.get((table, day))) for table in (*DATED_TABLES, MASTER)
        )
        for source_table, day in digests
        if source_table == "payment_ro"
    }


def _summarize_daily_inputs(table: str, rows: DataFrame) -> DataFrame:
    """For each load and day, return one digest row plus one row per referenced master record."""
    row_hash = _content_hash(rows.drop("load").schema)
    references = (
        _build_reference_key(kind, column)
        for column, kind in MASTER_REFERENCES.get(table, {}).items()
    )
    return (
        _explode_affected_days(table, rows)
        .withColumn("digest", row_hash)
        .withColumn("reference", explode(array(lit(NO_REFERENCE), *references)))
        .dropna(subset="reference")
        .groupBy("load", "dt", "reference")
        .agg(
            F.sum(when(col("reference") == NO_REFERENCE, col("digest"))).alias("digest")
        )
        .select("load", col("dt").cast("string").alias("day"), "reference", "digest")
    )


def _compute_master_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Hash the lookup results for each reference key, so a mall contributes to the digests of its partner's artists."""
    lookups = (
        ("artist", "artist_id", artist_partner_names(spark, source)),
        ("project", "project_id", project_business_models(spark, source)),
        ("country", "code", OrderMartInputs(spark, source).countries),
    )
    row_hashes = union_by_name(
        lookup.select(
            _build_reference_key(kind, key).alias("reference"),
            _content_hash(lookup.schema).alias("digest"),
        )
        for kind, key, lookup in lookups
    )
    return row_hashes.groupBy("reference").agg(F.sum("digest").alias("digest"))


def _build_reference_key(kind: str, key: str) -> Column:
    """Prefix the key with its record kind. A null key yields null, which never matches in a join."""
    return concat(lit(f"{kind} "), col(key).cast("string"))


def _content_hash(schema: StructType) -> Column:
    """Hash a row's values together with its null flags.

    ``xxhash64`` skips nulls, so without the flags it would miss a value moving to an adjacent null column. Nested
    values are serialized to JSON, where field names identify the position. Serializing whole rows would cost more
    than reading them.
    """
    values = (
        (
            to_json(field.name, MICROSECOND_FORMAT_OPTIONS)
            if isinstance(field.dataType, NESTED_TYPES)
            else field.name
        )
        for field in schema
    )
    return xxhash64(*values, *map(isnull, schema.names)).cast("decimal(28,0)")


def _explode_affected_days(table: str, rows: DataFrame) -> DataFrame:
    """Return each source row once per mart day ``dt`` it can affect."""
    inputs = OrderMartInputs(rows.sparkSession, {table: rows})
    match table:
        case "payment_ro":
            return inputs.payments
        case "orders_ro":
            return inputs.orders
        case "order_line_ro":
            return inputs.lines
    return rows.withColumn(
        "dt", explode(array(*(date_add(load_day(), offset) for offset in (-1, 0, 1))))
    )
