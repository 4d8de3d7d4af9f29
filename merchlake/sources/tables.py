"""Read lake tables by name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, from_json, lit
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampNTZType

from merchlake.sources.database import CATALOG_PREFIX, parse_catalog_location
from merchlake.sources.schemas import SCHEMAS

# Supported sources for a job's input tables:
#   <folder>            one Parquet file or directory ``<table>.parquet`` per table
#   raw:<folder>        same layout, with columns that need type conversion, such as epoch millisecond timestamps
#   catalog:<database>  tables in the Spark catalog
#   csv:<folder>        one CSV file or directory ``<table>.csv`` per table, with a header
#   a mapping           DataFrames keyed by table name
Source = str | Mapping[str, DataFrame]

CSV_PREFIX, RAW_PREFIX = "csv:", "raw:"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema, or with the source schema if none is declared."""
    if isinstance(source, Mapping):
        return source[name]
    if source.startswith(CATALOG_PREFIX):
        database, _ = parse_catalog_location(source)
        return conform_to_schema(spark.table(f"{database}.{name}"), name)
    if source.startswith(CSV_PREFIX):
        path = f"{source.removeprefix(CSV_PREFIX)}/{name}.csv"
        return conform_to_schema(
            spark.read.csv(path, header=True, escape='"', multiLine=True), name
        )
    if source.startswith(RAW_PREFIX):
        return conform_to_schema(
            spark.read.parquet(table_path(source.removeprefix(RAW_PREFIX), name)), name
        )
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(source, name))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns by name to match the declared schema. Arrays stored as strings are parsed as JSON.

    Integer timestamps are interpreted as epoch milliseconds. Missing columns are null, as when reading Parquet.
    """
    if name not in SCHEMAS:
        return df
    source_types = {column.lower(): dtype for column, dtype in df.dtypes}

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return lit(None).cast(field.dataType)
        if (
            isinstance(field.dataType, ArrayType)
            and source_types[field.name] == "string"
        ):
            return from_json(field.name, field.dataType)
        if field.dataType == TimestampNTZType() and source_types[field.name] in (
            "bigint",
            "string",
        ):
            epoch_millis = col(field.name).try_cast("bigint")
            timestamp = expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_millis * expr(
                "INTERVAL '0.001' SECOND"
            )
            return coalesce(
                timestamp, col(field.name).cast("string").cast(field.dataType)
            )
        return col(field.name).cast(field.dataType)

    return df.select(
        *(
            cast_field(field).alias(field.name)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
    )


def is_database(source: Source) -> bool:
    """Return whether the source is a database in the Spark catalog."""
    return isinstance(source, str) and source.startswith(CATALOG_PREFIX)


def get_lake_folder(source: Source) -> str | None:
    """Return the folder of a Parquet source, or None for other source types."""
    if isinstance(source, Mapping) or source.startswith((CATALOG_PREFIX, CSV_PREFIX)):
        return None
    return source.removeprefix(RAW_PREFIX)


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a lake folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
