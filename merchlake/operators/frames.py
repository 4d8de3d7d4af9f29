"""Union and join helpers for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def left_join_lookups(df: DataFrame, join_key: str, *lookups: DataFrame) -> DataFrame:
    """Left join each lookup to ``df`` on the same key, so that all joins share one partitioning."""
    return reduce(lambda acc, lookup: acc.join(lookup, join_key, "left"), lookups, df)
