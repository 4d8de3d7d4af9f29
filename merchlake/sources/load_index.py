"""A data-skipping index of min/max timestamps per load, which lets jobs prune loads outside their period.

Built-in pruning cannot do this. The load day does not bound row timestamps, since rows may arrive weeks late or with
an unparseable load day, and Spark does not skip Parquet data on ``timestamp_ntz`` filters. The index is only an
optimization: loads that are not indexed, or have changed since indexing, are always read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from merchlake.functions.text import null_to_empty
from merchlake.periods import ALL_DAYS, Period
from merchlake.sources.database import parse_catalog_location
from merchlake.sources.loads import LoadSummaries, list_loads
from merchlake.sources.output import Output
from merchlake.sources.schemas import LOAD_DAY_COLUMNS
from merchlake.sources.tables import Source, is_database, get_lake_folder, read_table

LOAD_INDEX = "load_index"
TIME_RANGES_SCHEMA = "load_day string, row_cnt bigint, time_column string, first_time timestamp_ntz, last_time timestamp_ntz"

# Overrides the index directory, which defaults to the lake or database directory.
INDEX_FOLDER_SETTING = "spark.merchlake.indexFolder"


def get_load_index(output: Output) -> LoadSummaries:
    """Return the index in ``output``: the row count and each timestamp column's range per load and load day."""
    return LoadSummaries(output, LOAD_INDEX, TIME_RANGES_SCHEMA, _compute_time_ranges)


def resolve_index_output(
    spark: SparkSession, source: Source, index_folder: str | None = None
) -> Output | None:
    """Return the output location of a source's indexes, or None if its loads cannot be listed."""
    if is_database(source):
        name, folder = parse_catalog_location(source)
        source_folder = folder or spark.catalog.getDatabase(name).locationUri
    else:
        source_folder = get_lake_folder(source)
    return (
        Output(
            spark, index_folder or spark.conf.get(INDEX_FOLDER_SETTING, source_folder)
        )
        if source_folder
        else None
    )


def read_period(
    spark: SparkSession,
    source: Source,
    table: str,
    period: Period,
    timestamp_col: str,
    index_folder: str | None = None,
) -> DataFrame:
    """Read the rows whose ``timestamp_col`` falls in ``period``, pruning loads with the index if available."""
    in_period = period.has_instant(timestamp_col)
    index_output = period != ALL_DAYS and resolve_index_output(
        spark, source, index_folder
    )
    if not index_output or not (index := get_load_index(index_output)).covers(table):
        return read_table(spark, source, table).filter(in_period)

    loads = list_loads(spark, source, table)
    out_of_range_df = (
        index.read()
        .filter((col("table_name") == table) & (col("time_column") == timestamp_col))
        .groupBy("load", "stamp")
        .agg(count_if(period.overlaps("first_time", "last_time")).alias("ranges_met"))
        .filter("ranges_met = 0")
    )
    pruned_loads = [
        load
        for load, version, _ in out_of_range_df.collect()
        if loads.still_has(load, version)
    ]
    return loads.without(pruned_loads).filter(in_period)


def _compute_time_ranges(table: str, rows: DataFrame) -> DataFrame:
    load_day = (
        null_to_empty(LOAD_DAY_COLUMNS[table])
        if table in LOAD_DAY_COLUMNS
        else lit(None).cast("string")
    )
    ranges = (
        struct(
            lit(name).alias("time_column"),
            F.min(name).alias("first_time"),
            F.max(name).alias("last_time"),
        )
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    )
    return (
        rows.groupBy("load", load_day.alias("load_day"))
        .agg(count("*").alias("row_cnt"), array(*ranges).alias("ranges"))
        .select("load", "load_day", "row_cnt", inline("ranges"))
    )
