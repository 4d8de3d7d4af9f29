"""Infer foreign key relationships from the data for the entity-relationship diagram."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    from_json,
    greatest,
    inline_outer,
    lit,
    struct,
    try_divide,
)

from merchlake.functions.numbers import or_zero, total
from merchlake.operators.frames import union_by_name
from merchlake.plans.catalog.columns import COLUMN_KEYS, unpivot_columns, read_tables
from merchlake.sources.schemas import HEADER_ID_COLUMNS, REPLICA_TABLES
from merchlake.sources.tables import Source

TARGET_SCHEMA = "struct<target_table: string, target_column: string>"


def foreign_key_discovery(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = REPLICA_TABLES,
    min_share: float = 0.5,
) -> DataFrame:
    """Match each ``*_id`` column to the primary keys and header IDs containing at least ``min_share`` of its distinct values.

    This finds targets that cannot be inferred from a name such as ``ref_id``. Values are compared as strings, so IDs
    stored in string columns also match. Tables with overlapping ID ranges can produce false positives. A column that
    is empty or matches no known key gets a single row with a null target.
    """
    dfs = read_tables(spark, source, tables)
    columns = [(table, column) for table, df in dfs.items() for column in df.columns]
    target_keys = [
        (table, column)
        for table, column in columns
        if column in (dfs[table].columns[0], HEADER_ID_COLUMNS.get(table))
    ]
    fk_candidates = [
        (table, column)
        for table, column in columns
        if column.endswith("_id") and (table, column) not in target_keys
    ]

    # Use one boolean flag per target key instead of collecting a set of names, so this stays a plain hash aggregation.
    targets_by_flag = {
        f"in_{index}": struct(*map(lit, key)).cast(TARGET_SCHEMA)
        for index, key in enumerate(target_keys)
    }
    membership_aggs = (
        bool_or((col("table_name") == table) & (col("column_name") == column)).alias(
            flag
        )
        for flag, (table, column) in zip(targets_by_flag, target_keys)
    )
    target_values_df = (
        unpivot_columns(dfs, lambda table, column: (table, column.name) in target_keys)
        .groupBy("value")
        .agg(*membership_aggs)
    )
    fk_values_df = unpivot_columns(
        dfs, lambda table, column: (table, column.name) in fk_candidates
    ).distinct()
    # This aggregation leaves only a few rows per column: one for each combination of matched target keys.
    match_counts_df = (
        fk_values_df.join(target_values_df, "value", "left")
        .groupBy(*COLUMN_KEYS, *targets_by_flag)
        .count()
    )
    candidate_names = from_json(lit(json.dumps(fk_candidates)), "array<array<string>>")
    all_candidates_df = (
        spark.range(1)
        .select(explode(candidate_names))
        .selectExpr("col[0] AS table_name", "col[1] AS column_name")
    )

    target_matches = array(
        *(
            target.withField("found_cnt", total("count", col(flag)))
            for flag, target in targets_by_flag.items()
        )
    )
    likely_targets = F.filter(
        "found",
        lambda target: target["found_cnt"]
        >= greatest(min_share * col("distinct_cnt"), lit(1)),
    )
    return (
        union_by_name([match_counts_df, all_candidates_df])
        .groupBy(*COLUMN_KEYS)
        .agg(total("count").alias("distinct_cnt"), target_matches.alias("found"))
        .select(*COLUMN_KEYS, "distinct_cnt", inline_outer(likely_targets))
        .select(
            *COLUMN_KEYS,
            "target_table",
            "target_column",
            "distinct_cnt",
            or_zero("found_cnt").alias("found_cnt"),
        )
        .withColumn("found_share", try_divide("found_cnt", "distinct_cnt"))
    )
