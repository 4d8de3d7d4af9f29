"""Helpers for inspecting a job's Spark query plans and execution metrics."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

TRACKED_JOB_KEY = "tests.watchedJob"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def count_files_read(df: DataFrame) -> int:
    """Return the number of files Spark scans for a filtered table."""
    scan = df.select("*")
    scan.collect()
    return (
        scan._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def get_shuffled_tables(df: DataFrame) -> set[str]:
    """Return the lake tables that are shuffled between their scan and their first join."""
    shuffled_tables, ancestors = set(), []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, name) for level, name in ancestors if level < depth]
        if operator := re.match(r"Exchange|\w+Join", line[depth:]):
            ancestors.append((depth, operator[0]))
        elif ancestors and ancestors[-1][1] == "Exchange":
            shuffled_tables.update(re.findall(r"FileScan .*?\b(\w+_ro)\b", line))
    return shuffled_tables


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle exchange in the plan."""
    shuffled_columns = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffled_columns.append(list(node.schema().fieldNames()))
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return shuffled_columns


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[tuple[str | None, str]]]:
    """Capture the thread's `TRACKED_JOB_KEY` property and the physical plan for each write or collect in the block."""
    plans = []

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            plans.append(
                (
                    spark.sparkContext.getLocalProperty(TRACKED_JOB_KEY),
                    get_physical_plan(df),
                )
            )
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, actions in (
            (DataFrameWriter, ("parquet", "text")),
            (type(spark.range(0)), ("collect", "toArrow")),
        ):
            for action in actions:
                patch.setattr(cls, action, wrap_action(getattr(cls, action)))
        yield plans


def count_table_scans(plans: list[tuple[str | None, str]]) -> Counter[str]:
    """Count the scans of each lake table across the plans."""
    return Counter(
        table
        for _, plan in plans
        for table in re.findall(r"FileScan .*?/(\w+)\.parquet\]", plan)
    )


@contextmanager
def tasks_per_join(
    spark: SparkSession, key: str, value: object
) -> Iterator[list[list[int]]]:
    """For each join on ``key`` in the block, record per-task counts of output rows whose key equals ``value``."""
    df_class = type(spark.range(0))
    task_row_counts = []
    original_join = df_class.join

    def spy_on_join(left, right, on, how=None):
        joined_df = original_join(left, right, on, how)
        if key in ([on] if isinstance(on, str) else on):
            rows = joined_df.select(key, spark_partition_id().alias("task")).collect()
            task_row_counts.append(
                list(Counter(row.task for row in rows if row[key] == value).values())
            )
        return joined_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "join", spy_on_join)
        yield task_row_counts
