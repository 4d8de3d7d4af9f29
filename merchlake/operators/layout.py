"""Partitioning that lets joins, windows and a day-partitioned write share a single shuffle.

Shuffling by key spreads each day across all tasks, so writing by day requires a second shuffle. Instead, small days
share a task, and large days are hash-partitioned by key across as many tasks as their size requires. Co-partitioned
DataFrames need no further shuffle in any join or window whose keys include `TASK_COLUMN`.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sequence,
    try_element_at,
    unix_date,
    when,
)

from merchlake.operators.skew import HotKeys

TASK_COLUMN = "_task"

# Each task writes its own files, so avoid shrinking tasks below this size just to increase parallelism.
MIN_TASK_BYTES = 8 * 2**20


@dataclass(frozen=True, eq=False)
class DayPartitioning:
    """Maps each value of the date column ``day``, as days since the Unix epoch, to a range of task IDs.

    The mapping only affects row placement, never results. Unlisted days are spread across all tasks.
    """

    day: str
    tasks_of_day: Mapping[int, range]

    @property
    def tasks(self) -> int:
        """The total number of tasks."""
        return max(
            (task_range.stop for task_range in self.tasks_of_day.values()), default=1
        )

    def deal(self, df: DataFrame, spread: HotKeys, copied: HotKeys) -> DataFrame:
        """Add `TASK_COLUMN` and repartition by it to co-locate rows with the same day and key.

        Hot keys in ``spread`` are instead salted across all of their day's tasks. The other side of a join must
        pass the same keys as ``copied``, which replicates their rows to each of those tasks.
        """
        first_task, task_count = self._first_task_and_count()
        salts = (when(spread.is_hot(), col(column)) for column in spread.along)
        # Hash the key as a string so that its task does not depend on the width of its data type.
        task_id = first_task + pmod(
            F.hash(col(spread.key).cast("string"), *salts), task_count
        )
        if copied.values:
            task_id = explode(
                when(
                    copied.is_hot(), sequence(first_task, first_task + task_count - 1)
                ).otherwise(array(task_id))
            )
        # Spark would discard this partitioning in a join if there were only one partition or one side were broadcast.
        return (
            df.withColumn(TASK_COLUMN, task_id)
            .repartitionById(max(2, self.tasks), TASK_COLUMN)
            .hint("merge")
        )

    def _first_task_and_count(self) -> tuple[Column, Column]:
        days = [
            dict(day=day, own=dict(first=tasks.start, count=len(tasks)))
            for day, tasks in self.tasks_of_day.items()
        ]
        entries = from_json(
            lit(json.dumps(days)),
            "array<struct<day: int, own: struct<first: int, count: int>>>",
        )
        task_range = try_element_at(map_from_entries(entries), unix_date(self.day))
        return coalesce(task_range["first"], lit(0)), coalesce(
            task_range["count"], lit(self.tasks)
        )


def plan_day_partitions(
    df: DataFrame, day_column: str, row_bytes: int
) -> DayPartitioning:
    """Plan partitions from daily row counts and the estimated row size. ``day_column`` must not contain nulls."""
    bytes_by_day = {
        epoch_day: count * row_bytes
        for epoch_day, count in df.groupBy(unix_date(day_column)).count().collect()
    }
    task_bytes = _target_partition_bytes(df.sparkSession, sum(bytes_by_day.values()))
    tasks_by_day = {}
    task_range = range(0)
    remaining_bytes = 0
    for epoch_day, day_bytes in sorted(bytes_by_day.items()):
        if day_bytes > remaining_bytes:
            task_range = range(
                task_range.stop, task_range.stop + math.ceil(day_bytes / task_bytes)
            )
            remaining_bytes = task_bytes
        tasks_by_day[epoch_day] = task_range
        remaining_bytes -= day_bytes
    return DayPartitioning(day_column, tasks_by_day)


def _target_partition_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the advisory partition size, reduced if it would leave cores idle, as adaptive query execution does."""
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    )
    return min(
        advisory_bytes,
        max(MIN_TASK_BYTES, total_bytes // spark.sparkContext.defaultParallelism),
    )
