"""Ingestion and reconciliation of stock adjustments from warehouse CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from merchlake.functions.numbers import plain_integer
from merchlake.operators.picks import last_per_key
from merchlake.plans.stock.events import deduplicate_events, read_stock_log
from merchlake.sources.keyed import KeyedTable
from merchlake.sources.landed import (
    parse_csv_lines,
    detect_layout_error,
    quarantine_bad_lines,
)
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

COLUMNS = "id warehouse_id sku_id status type reason adjusted_quantity adjusting_quantity updated_at".split()
INTEGER_COLUMNS = (
    "id",
    "warehouse_id",
    "sku_id",
    "adjusted_quantity",
    "adjusting_quantity",
)
MILLISECOND_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"

# Sort order that determines the latest version of an adjustment.
VERSION_ORDER = ("updated_at", "file_id", "line_no")


def _parse_csv_lines(
    spark: SparkSession, source: Source, by_name: bool = False
) -> DataFrame:
    """Parse each line into typed `COLUMNS`, with any validation error in ``problem``."""
    cells = col("cells")
    parsed = {name: plain_integer(cells[name]) for name in INTEGER_COLUMNS}
    parsed["updated_at"] = regexp_extract(
        cells["updated_at"], MILLISECOND_TIMESTAMP_PATTERN, 0
    ).try_cast("timestamp_ntz")

    error = detect_layout_error()
    for name in ("id", "updated_at"):
        error = error.when(cells[name].isNull(), f"{name} is empty")
    for name, value in parsed.items():
        error = error.when(
            cells[name].isNotNull() & value.isNull(), f"{name} is unreadable"
        )

    lines = parse_csv_lines(
        read_table(spark, source, "landed_files"), "adjustment_csv", COLUMNS, by_name
    )
    typed_cols = (parsed.get(name, cells[name]).alias(name) for name in COLUMNS)
    return lines.select(
        *typed_cols, "file_id", "line_no", "line", error.alias("problem")
    )


def read_latest_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest valid version of each adjustment directly from the landed files."""
    return last_per_key(
        _parse_csv_lines(spark, source).filter("problem IS NULL"), ["id"], VERSION_ORDER
    ).select(*COLUMNS)


def adjustment_csv_load(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Upsert adjustment files into a table holding the latest version of each adjustment, and return it.

    Versions may arrive in any file and in any order. The latest is chosen by ``updated_at``, then file, then line
    number, so reloading a file is idempotent. Invalid lines and changed headers are quarantined.
    With ``by_name``, columns are matched using each file's header instead of by position.
    """
    output = Output(spark, out)
    with working_folder(spark) as folder:
        valid_rows = quarantine_bad_lines(
            output,
            "adjustments",
            materialize(_parse_csv_lines(spark, source, by_name), folder),
        )
        table = KeyedTable(
            output, "adjustments", valid_rows.schema, "id", VERSION_ORDER
        )
        table.upsert(valid_rows)
    return table.read().select(*COLUMNS)


def adjustment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return adjustments that do not match between the warehouse files and the stock log.

    ``not_reported``: booked, but missing from the files. ``not_completed``: booked, but its latest status is not
    completed. ``not_booked``: completed, but missing from the log. ``differs``: booked with a different quantity.
    """
    log = read_stock_log(spark, source).filter(
        "ref_type = 'ADJUSTMENT' AND ref_id IS NOT NULL"
    )
    booked = (
        deduplicate_events(log, "ref_id", "sku_id", "delta")
        .groupBy("ref_id")
        .agg(F.min("sku_id"), F.sum("delta"))
    )
    finding = """CASE
        WHEN updated_at IS NULL THEN 'not_reported'
        WHEN status IS DISTINCT FROM 'COMPLETED' THEN nvl2(booked_qty, 'not_completed', NULL)
        WHEN booked_qty IS NULL THEN 'not_booked'
        WHEN booked_qty IS DISTINCT FROM adjusting_quantity THEN 'differs'
    END"""
    return (
        read_latest_adjustments(spark, source)
        .join(booked.toDF("id", "booked_sku_id", "booked_qty"), "id", "full")
        .selectExpr(
            "id AS adjustment_id",
            "coalesce(sku_id, booked_sku_id) AS sku_id",
            f"{finding} AS finding",
            "adjusting_quantity AS reported_qty",
            "booked_qty",
        )
        .filter("finding IS NOT NULL")
    )
