"""Tests for column statistics derived from a table's value counts."""

from decimal import Decimal

from merchlake.plans.catalog.census import compute_column_stats
from merchlake.plans.catalog.values import MAX_CODES
from tests.results import rows

SCHEMA = "id long, price decimal(9,2), info string, tags array<int>"
PROFILE_COLUMNS = "column_name row_cnt value_cnt distinct_cnt max_length inferred_type sample_value".split()


def test_column_stats_and_json_key_counts_include_duplicates(spark):
    input_rows = [
        (3, Decimal(2), '{"a":1}', [1]),
        (2, Decimal("1.5"), '{"a":1}', []),
        (1, None, '{"a":1,"b":2}', None),
    ]
    df = spark.createDataFrame([*input_rows, input_rows[0]], SCHEMA)

    stats = {
        (row.column_name, row.json_key): row
        for row in compute_column_stats(df).collect()
    }

    assert [
        tuple(stats[name, None][field] for field in PROFILE_COLUMNS)
        for name in df.columns
    ] == [
        ("id", 4, 4, 3, None, "BIGINT", "1"),
        ("price", 4, 3, 2, None, "DOUBLE", "1.50"),
        ("info", 4, 4, 2, 13, "VARCHAR (JSON)", '{"a":1,"b":2}'),
        ("tags", 4, 3, None, None, "ARRAY", "[...]"),
    ]
    assert {key: row.row_cnt for (_, key), row in stats.items() if key} == {
        "a": 4,
        "b": 1,
    }
    empty_stats = rows(
        compute_column_stats(df.limit(0)), "position", "row_cnt", "distinct_cnt"
    )
    assert empty_stats == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, None)]


def test_distinct_values_are_listed_only_for_low_cardinality_columns(spark):
    cardinalities = (1, MAX_CODES, MAX_CODES + 1, 50, 5000)
    df = spark.range(5000).selectExpr(*(f"id % {n} AS of{n}" for n in cardinalities))

    actual = {
        row.column_name: set(row.few_values or ())
        for row in compute_column_stats(df).collect()
    }

    assert actual == {
        f"of{n}": set(map(str, range(n))) if n <= MAX_CODES else set()
        for n in cardinalities
    }
