"""Incremental maintenance of the lake's load index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from merchlake.plans.lake.totals import SHIPMENT_TOTALS, SALES_TOTALS
from merchlake.sources.load_index import LOAD_INDEX, get_load_index
from merchlake.sources.output import Output
from merchlake.sources.tables import Source

# Tables that jobs filter to a period using only a timestamp column.
INDEXED_TABLES = (
    "stock_usage_ro",
    "delivery_item_ro",
    "warehouse_item_ro",
    "order_line_ro",
)


def refresh_index(source: Source, output: Output, tables: Sequence[str]) -> DataFrame:
    """Refresh the index for the given tables, report the changes and return their index entries."""
    index = get_load_index(output)
    changes = index.refresh(source, tables)
    output.report(
        LOAD_INDEX,
        **{table: table_changes._asdict() for table, table_changes in changes.items()}
    )
    return (
        index.read()
        .filter(col("table_name").isin(*tables) & col("row_cnt").isNotNull())
        .drop("stamp")
    )


def index_loads(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    tables: Sequence[str] = INDEXED_TABLES
) -> DataFrame:
    """Index the timestamps in each load of the large tables so jobs can skip loads outside their period.

    Only new and changed loads are read. Their shipped and sold totals per SKU are also stored. Jobs use the index
    if ``out`` is the source itself or is configured in ``spark.merchlake.indexFolder``. A stale index never
    affects their results.
    """
    output = Output(spark, out)
    for totals in (SHIPMENT_TOTALS, SALES_TOTALS):
        if totals.table in tables:
            totals.refresh(source, output)
    return refresh_index(source, output, tables)
