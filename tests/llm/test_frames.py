import pyarrow as pa
import pytest
from pyspark import TaskContext

from merchlake.llm.frames import group_round_robin
from tests.results import rows


@pytest.mark.parametrize(("groups", "tasks"), [(1, 1), (3, 3), (50, 10)])
def test_assigns_whole_groups_round_robin_to_bounded_number_of_tasks(
    spark, groups, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 10)

    def describe_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "pool": group["pool"][:1],
                "size": [len(group)],
                "task": [TaskContext.get().partitionId()],
            }
        )

    grouped = group_round_robin(
        session.range(7 * groups).selectExpr(f"id % {groups} AS pool"), "pool", groups
    )

    actual = rows(
        grouped.applyInArrow(describe_group, "pool long, size long, task long")
    )
    assert actual == [(pool, 7, pool % tasks) for pool in range(groups)]
