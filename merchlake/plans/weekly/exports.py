"""Load weekly product metrics from the shop's web analytics CSV exports."""

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from merchlake.functions.numbers import (
    or_zero,
    plain_integer,
    whole_part,
    cast_decimals_to_double,
)
from merchlake.functions.text import null_to_empty, strip
from merchlake.sources.landed import (
    parse_csv_lines,
    detect_layout_error,
    quarantine_bad_lines,
)
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

NAME_COLUMNS = ("product_name", "artist_name")
NUMERIC_COLUMN_PARSERS = {
    "visitor_cnt": plain_integer,
    "buyer_cnt": plain_integer,
    "order_cnt": plain_integer,
    "gmv": whole_part,
}

# Weights of the visitor and buyer counts in a product's score.
VISITOR_WEIGHT, BUYER_WEIGHT = 0.4, 0.6


def _parse_csv_lines(files: DataFrame, by_name: bool) -> DataFrame:
    """Parse each line into typed columns, recording any validation error in ``problem``."""
    cells = col("cells")
    parsed_columns = {
        name: parse(cells[name]) for name, parse in NUMERIC_COLUMN_PARSERS.items()
    }
    error = detect_layout_error()
    for name, value in parsed_columns.items():
        error = error.when(
            cells[name].isNotNull() & value.isNull(), f"{name} is unreadable"
        )

    return parse_csv_lines(
        files, "product_csv", [*NAME_COLUMNS, *NUMERIC_COLUMN_PARSERS], by_name
    ).select(
        "file_id",
        "line_no",
        "week_start",
        *(strip(null_to_empty(cells[name])).alias(name) for name in NAME_COLUMNS),
        *(or_zero(value).alias(name) for name, value in parsed_columns.items()),
        "line",
        error.alias("problem"),
    )


@contextmanager
def scored_products(
    files: DataFrame,
    output: Output,
    visitor_weight: float = VISITOR_WEIGHT,
    buyer_weight: float = BUYER_WEIGHT,
    by_name: bool = False,
) -> Iterator[DataFrame]:
    """Yield valid export rows with an exact ``score``, parsed once per ``with`` block. Invalid rows are quarantined."""
    # Decimal weights keep scores exact, so floating-point error cannot affect tie-breaking.
    score = col("visitor_cnt") * Decimal(str(visitor_weight)) + col(
        "buyer_cnt"
    ) * Decimal(str(buyer_weight))
    with working_folder(output.spark) as scratch_dir:
        lines = materialize(_parse_csv_lines(files, by_name), scratch_dir)
        yield quarantine_bad_lines(output, "product_export", lines).withColumn(
            "score", score
        )


def product_export_load(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    visitor_weight: float = VISITOR_WEIGHT,
    buyer_weight: float = BUYER_WEIGHT,
    by_name: bool = False,
) -> DataFrame:
    """Write the weekly product exports as typed rows, scored by weighted visitor and buyer counts.

    Empty numeric fields default to 0. Lines with malformed numbers or the wrong field count are quarantined. An
    unexpected header is also quarantined as a warning, but its file is still parsed by position. With ``by_name``,
    columns are resolved from each file's header instead.
    """
    output = Output(spark, out)
    files = read_table(spark, source, "landed_files")
    with scored_products(
        files, output, visitor_weight, buyer_weight, by_name
    ) as scored:
        return output.write("product_export", cast_decimals_to_double(scored))
