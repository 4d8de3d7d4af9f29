"""Join, grouping and sampling helpers whose cost stays bounded regardless of the data distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from merchlake.operators.skew import find_hot_keys

BROADCAST_BYTES_SETTING = "spark.merchlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a materialised lookup with one row per key to a DataFrame that is cheap to scan but costly to shuffle.

    The lookup's size is estimated first. A small lookup is broadcast to avoid a shuffle. Otherwise both
    sides are shuffled, and hot keys are salted using ``salt_cols``.
    """
    lookup_bytes = (
        lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    ):
        return df.join(broadcast(lookup_df), join_key, "left")
    return (
        find_hot_keys(df, join_key)
        .renamed(join_key, salt_cols)
        .join(df, lookup_df, "left")
    )


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group rows by ``group_col``, an integer id below ``num_groups``. Intended for small, compute-heavy groups.

    Groups are assigned to partitions round-robin, since hash partitioning would cause skew and Spark would coalesce
    the small partitions. Once groups outnumber both the cores and the shuffle partitions, each task processes several
    sequentially, so the partition count stays bounded.
    """
    spark = df.sparkSession
    num_partitions = min(
        num_groups,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        ),
    )
    assigned_df = df.withColumn("task", (col(group_col) % num_partitions).cast("int"))
    return assigned_df.repartitionById(num_partitions, "task").groupBy(
        "task", group_col
    )


def deterministic_random(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hashing their values. Prefiltering keeps the shuffle small."""
    sample_key = deterministic_random(*df.columns)
    fraction = 2 * (limit + 10) / max(df.count(), 1)
    return df.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(limit)
