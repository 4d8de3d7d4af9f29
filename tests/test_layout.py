"""Tests for partitioning rows across tasks by day and key."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, unix_date

from merchlake.operators.layout import TASK_COLUMN, DayPartitioning, plan_day_partitions
from merchlake.operators.skew import HotKeys
from tests.results import rows

NONE_HOT = HotKeys("key", ["id"])
SEVEN_HOT = HotKeys("key", ["id"], {7: 2})


def make_range_df(spark, num_rows, day="0", key="id"):
    return spark.range(num_rows).selectExpr(
        "id", f"{key} AS key", f"date_from_unix_date(int({day})) AS day"
    )


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def test_large_days_are_split_and_small_days_are_coalesced(small_tasks):
    df = make_range_df(small_tasks, 8000, day="if(id < 4000, 40, id % 40)")
    partitioning = plan_day_partitions(df, "day", row_bytes=1)

    assignments = rows(
        partitioning.deal(df, NONE_HOT, NONE_HOT).select(
            spark_partition_id(), unix_date("day")
        )
    )

    assert all(
        900 < size < 1100
        for size in Counter(partition_id for partition_id, _ in assignments).values()
    )
    assert Counter(day for _, day in set(assignments)) == dict.fromkeys(
        range(40), 1
    ) | {40: 4}


def test_task_count_scales_with_row_count(small_tasks):
    assert [
        plan_day_partitions(make_range_df(small_tasks, num_rows), "day", 64).tasks
        for num_rows in (0, 160, 1600)
    ] == [1, 10, 100]


def test_hot_key_is_salted_within_its_day_and_each_row_joins_once(spark):
    partitioning = DayPartitioning("day", {-1: range(2), 0: range(2, 6)})
    salted_df = partitioning.deal(
        make_range_df(spark, 900, key="if(id % 3 = 0, id, 7)"),
        spread=SEVEN_HOT,
        copied=NONE_HOT,
    )
    replicated_df = partitioning.deal(
        make_range_df(spark, 900), spread=NONE_HOT, copied=SEVEN_HOT
    ).drop("id")

    joined = rows(
        salted_df.join(replicated_df, ["key", "day", TASK_COLUMN]), "id", TASK_COLUMN
    )

    assert [row_id for row_id, _ in joined] == list(range(900))
    assert max(Counter(task for _, task in joined).values()) < 300


@pytest.mark.parametrize("tasks_of_day", [{}, {1: range(4)}])
def test_rows_are_copartitioned_for_unplanned_days_and_mixed_key_types(
    spark, tasks_of_day
):
    partitioning = DayPartitioning("day", tasks_of_day)
    long_key_df, int_key_df = (
        partitioning.deal(make_range_df(spark, 90, "id % 3", key), NONE_HOT, NONE_HOT)
        for key in ("id", "int(id)")
    )
    assert long_key_df.join(int_key_df, ["key", "day", TASK_COLUMN]).count() == 90
