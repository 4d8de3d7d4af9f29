"""Jobs that write, refresh, audit and consume period extracts."""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from merchlake.defaults import EARLIEST_SKU_DAY, REVIEW_WEEK
from merchlake.operators.frames import union_by_name
from merchlake.operators.steps import try_run_all
from merchlake.periods import Period
from merchlake.plans.extract.sheets import SHEETS, Extract, RecentSkuExtract
from merchlake.plans.fulfilment.dashboard import sku_dashboard
from merchlake.sources.output import Output
from merchlake.sources.schemas import SCHEMAS
from merchlake.sources.scratch import working_folder
from merchlake.sources.tables import Source

COMPLETED_SHEETS_KEY = "extract_finished_sheets"

# Maps each lake table that the dashboard reads to the extract sheet that replaces it.
DASHBOARD_SHEETS = {
    "sku_ro": "sku",
    "stock_ro": "stock",
    "stock_usage_ro": "stock_usage",
    "bundled_sku_ro": "bundled_sku",
    "warehouse_item_ro": "outgoing_item",
    "delivery_item_ro": "delivery_item",
    "order_line_ro": "order_line",
}


def write_sheets(
    source: Source, period: Period, output: Output, sheet_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Write the given sheets concurrently and return those that succeeded; raise only if none did.

    The output folder's state records the period of each completed sheet. Sheets are removed from that state while
    they are rewritten, so a stale table from another run is never treated as complete.
    """
    other_sheets = {
        name: period
        for name, period in _get_completed_sheets(output).items()
        if name not in sheet_names
    }
    output.remember(COMPLETED_SHEETS_KEY, other_sheets)
    with working_folder(output.spark) as scratch:
        extract = Extract(output.spark, source, period, scratch)
        written_dfs, failures = try_run_all(
            output.spark,
            lambda name: output.write(name, extract.sheet(name)),
            sheet_names,
        )
    output.remember(
        COMPLETED_SHEETS_KEY, other_sheets | dict.fromkeys(written_dfs, period)
    )
    output.report("extract", period=period, finished=list(written_dfs), failed=failures)
    if not written_dfs:
        raise RuntimeError(f"no sheet could be extracted: {failures}")
    return written_dfs


def _get_completed_sheets(output: Output) -> dict[str, str]:
    return output.recall(COMPLETED_SHEETS_KEY) or {}


def _union_sheet_ids(sheets: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(name).alias("sheet"), "id") for name, df in sheets.items()
    )


def period_extract(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    period: Period = REVIEW_WEEK,
    sheets: Sequence[str] = SHEETS,
) -> DataFrame:
    """Write one period's stock, warehouse, delivery and order data as named tables, and return the ids written.

    A sheet that fails is reported and the others are still written.
    """
    return _union_sheet_ids(write_sheets(source, period, Output(spark, out), sheets))


def refresh_extract_bom(
    spark: SparkSession, source: Source, *, out: str, period: Period = REVIEW_WEEK
) -> DataFrame:
    """Add or overwrite only the bill of materials in an existing extract, and return the stored rows."""
    written_dfs = write_sheets(source, period, Output(spark, out), ["bundled_sku"])
    return written_dfs["bundled_sku"].select(
        "id", "sku_id", "bundled_sku_id", "quantity"
    )


def period_order_chain(
    spark: SparkSession, source: Source, *, period: Period = REVIEW_WEEK
) -> DataFrame:
    """Return the ids of the bundles, order lines and orders linked to a period's outgoing warehouse orders."""
    extract = Extract(spark, source, period, ids_only=True)
    return _union_sheet_ids(
        {name: extract.sheet(name) for name in ("order_bundle", "order_line", "orders")}
    )


def dashboard_from_extract(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Build the SKU dashboard from the completed extract in the ``source`` folder, without reading the lake."""
    extract = Output(spark, source)
    completed_sheets = _get_completed_sheets(extract)
    periods = {
        sheet: completed_sheets.get(sheet) for sheet in DASHBOARD_SHEETS.values()
    }
    if None in periods.values() or len(set(periods.values())) > 1:
        raise RuntimeError(
            f"{source} holds no finished extract of one period: {periods}"
        )
    table_dfs = {
        table: extract.read(sheet, SCHEMAS[table])
        for table, sheet in DASHBOARD_SHEETS.items()
    }
    return sku_dashboard(spark, table_dfs, out=out or source)


def period_extract_to_dashboard(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    period: Period = REVIEW_WEEK,
) -> DataFrame:
    """Run the weekly stock review: extract a period, then build the SKU dashboard from that extract alone."""
    output = Output(spark, out)
    write_sheets(source, period, output, list(DASHBOARD_SHEETS.values()))
    return dashboard_from_extract(spark, output.folder, out=out)


def row_count_audit(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REVIEW_WEEK,
    earliest_sku_day: date = EARLIEST_SKU_DAY,
) -> DataFrame:
    """Return the expected row count of each sheet without writing the extract.

    SKUs and groups are counted only if they are not deleted, were created since ``earliest_sku_day`` and had stock
    movements in the period. A failed count has ``ok`` set to false and does not stop the others.
    """
    with working_folder(spark) as scratch:
        extract = RecentSkuExtract(spark, source, period, scratch, earliest_sku_day)
        counts, _ = try_run_all(spark, lambda name: extract.sheet(name).count(), SHEETS)
    arrow_table = pa.table(
        {"sheet": SHEETS, "row_cnt": pa.array(map(counts.get, SHEETS), pa.int64())}
    )
    return spark.createDataFrame(arrow_table).withColumn(
        "ok", col("row_cnt").isNotNull()
    )
