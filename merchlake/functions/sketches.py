"""Sketch settings shared by the jobs that compute approximate aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, spark_partition_id

# Distinct-count sketches use 2^14 registers: a standard error of about 0.8%, in at most 16 KB.
SKETCH_PRECISION = 14

TASKS_PER_LANE = 512


def sketch_merge_salt() -> Column:
    """Return a salt column to add to the grouping key so that sketches are merged in two stages.

    Scanning a very large table produces hundreds of thousands of sketches, too many for one task to merge.
    """
    return floor(spark_partition_id() / TASKS_PER_LANE).alias("lane")
