"""Publish the lake as a catalog database, with the order tables bucketed by order id.

Identically bucketed tables are joined bucket by bucket, so the shuffle on order id happens once, when a load
arrives, instead of in every mart load, extract and audit.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from merchlake.operators.steps import run_all
from merchlake.sources.database import BucketSpec
from merchlake.sources.loads import Loads, list_loads
from merchlake.sources.output import Output
from merchlake.sources.schemas import LOAD_DAY_COLUMNS, SCHEMAS
from merchlake.sources.tables import get_lake_folder, table_path

ORDER_KEYS = {
    "payment_ro": "ref_id",
    "orders_ro": "id",
    "order_line_ro": "order_id",
    "claim_line_ro": "order_id",
}

ORDER_BUCKETS = 64


def publish_lake(
    spark: SparkSession, source: str, *, out: str, buckets: int = ORDER_BUCKETS
) -> DataFrame:
    """Register every table of a lake folder in the database ``out``, bucketing the order tables by order id.

    ``out`` is ``catalog:<database>``, which other jobs can then use as their source. The order tables are copied, and
    a rerun copies only the load days that have changed. All other tables reference the lake's files in place. A join on
    order id runs one task per bucket, so set ``buckets`` close to the number of cores; it cannot be changed later.
    """
    output = Output(spark, out)
    if get_lake_folder(source) != source or not output.database:
        raise ValueError(
            f"a lake is published from a Parquet folder to catalog:<database>, not {source} to {out}"
        )

    def publish_table(table: str) -> dict:
        loads = list_loads(spark, source, table)
        copied_count = 0
        if table in ORDER_KEYS:
            copied_count = _sync_bucketed_table(
                output, table, loads, BucketSpec(ORDER_KEYS[table], buckets)
            )
        else:
            partition_by = LOAD_DAY_COLUMNS[table] if loads.by_day else None
            output.database.publish(
                table, table_path(source, table), loads.rows.schema, partition_by
            )
        return dict(
            table_name=table,
            bucketed_by=ORDER_KEYS.get(table),
            load_cnt=len(loads.stamps),
            copied_cnt=copied_count,
        )

    return spark.createDataFrame(
        pa.Table.from_pylist(list(run_all(spark, publish_table, SCHEMAS).values()))
    )


def _sync_bucketed_table(
    output: Output, table: str, loads: Loads, buckets: BucketSpec
) -> int:
    """Sync the bucketed table with its lake table and return the number of loads copied."""
    state_key = f"{table}_buckets"
    partition_column = LOAD_DAY_COLUMNS[table]
    previous_state = output.recall(state_key) or {"count": buckets.count, "stamps": {}}
    if previous_state["count"] != buckets.count:
        raise ValueError(
            f"{table} is stored in {previous_state['count']} buckets, not {buckets.count}"
        )
    changes = loads.changes_since(previous_state["stamps"])
    loads_to_copy = changes.added + changes.replaced
    partitions_to_replace = changes.replaced + changes.removed
    if any(changes) and not loads.by_day:
        # An unpartitioned file can contain rows from any load day, so a full refresh is required.
        loads_to_copy = list(loads.stamps)
        partitions_to_replace = list(output.partitions(table, partition_column))
    output.replace_partitions(
        table,
        loads.only(loads_to_copy),
        partition_column,
        partitions_to_replace,
        buckets,
    )
    output.remember(state_key, {"count": buckets.count, "stamps": loads.stamps})
    return len(loads_to_copy)
