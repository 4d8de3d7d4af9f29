"""Select the first, last or top N rows per key. Map-side reduction keeps the shuffle small even for hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order`` columns."""
    return _pick_row_per_key(rows, key, order, min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order`` columns."""
    return _pick_row_per_key(rows, key, order, max_by)


def _pick_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*(name for name in rows.columns if name not in key))
    aggregated = rows.groupBy(*key).agg(
        agg_func(value_struct, struct(*order)).alias("picked")
    )
    return aggregated.select(
        *(name if name in key else f"picked.{name}" for name in rows.columns)
    )


def top_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, with a 1-based row number in ``position``.

    For counts up to 1,000, Spark also applies the limit before the shuffle (``WindowGroupLimit``).
    """
    if count < 1:
        raise ValueError(f"cannot pick {count} rows")
    position = row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)
