"""Tests for the daily sales KPIs: shuffled columns and counts over edge-case mart rows."""

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from merchlake.plans.orders.kpi import HEADINGS, compute_daily_kpis
from merchlake.plans.orders.mart import MART_SCHEMA
from merchlake.sources.output import Output
from tests.executions import get_shuffled_columns
from tests.results import rows

INPUT_SCHEMA = "completed_dt string, cancel_yn int, user_id string, order_id string, order_line_id string, quantity bigint"
FIRST, SECOND = "2026-03-01", "2026-03-02"


def make_stored_mart(spark, out, *input_rows):
    """Write and return a mart with `input_rows` in the `INPUT_SCHEMA` columns and nulls in all others."""
    input_df = spark.createDataFrame(list(input_rows), INPUT_SCHEMA)
    missing_fields = (
        field
        for field in StructType.fromDDL(MART_SCHEMA)
        if field.name not in input_df.columns
    )
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return Output(spark, out).write("mart", input_df.withColumns(null_columns))


def test_ids_are_shuffled_once_without_sum_columns(spark, out):
    shuffles = get_shuffled_columns(
        compute_daily_kpis(make_stored_mart(spark, out, (FIRST, 0, "1", "1", "1", 1)))
    )
    id_shuffles = [
        columns
        for columns in shuffles
        if {"id", "user_id", "order_id", "order_line_id"} & set(columns)
    ]
    assert [len(columns) for columns in id_shuffles] == [4]


def test_counts_distinct_non_null_ids_per_day_and_column(spark, out):
    mart_df = make_stored_mart(
        spark,
        out,
        (FIRST, 0, "1", "1", "1", 1),
        (FIRST, 0, "1", "1", "1", 1),
        (FIRST, 1, "1", "2", "1", 2),
        (FIRST, 1, "", "2", "2", None),
        (FIRST, None, None, "3", "3", 4),
        (FIRST, 0, None, "1", "4", 8),
        (SECOND, 0, None, None, None, 5),
        (None, 1, "1", "1", "1", None),
    )
    count_columns = [
        prefix + name
        for prefix in ("", "net_")
        for name in ("user_cnt", "ord_cnt", "ord_prd_cnt")
    ]

    assert rows(
        compute_daily_kpis(mart_df),
        "completed_dt",
        *count_columns,
        "quantity",
        "orders_per_user"
    ) == [
        (FIRST, 2, 3, 4, 1, 1, 2, 16, 1.5),
        (SECOND, 0, 0, 0, 0, 0, 0, 5, None),
        (None, 1, 1, 1, 0, 0, 0, 0, 1.0),
    ]


def test_empty_mart_returns_no_rows(spark, out):
    kpis_df = compute_daily_kpis(make_stored_mart(spark, out))
    assert (kpis_df.columns, kpis_df.collect()) == (list(HEADINGS), [])
