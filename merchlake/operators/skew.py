"""Hot key detection and salted joins for keys with too many rows for one task.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which is
not the case when one side is aggregated on the join key. It also never splits a window partition. `find_hot_keys`
covers both cases. Its sample only determines how rows are distributed across tasks; every row is processed, and
results never depend on the sample.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    grouping,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

# A key is hot if it fills at least two slices. A slice is 1/16 of the average row count per task, subject to
# a maximum of MAX_SLICES slices and the configured minimum slice size.
SLICES_PER_TASK = 16
MAX_SLICES = 32_768
SLICE_ROWS_SETTING = "spark.merchlake.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 16

BROADCAST_ROWS = 100_000


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The hot ``values`` of the column ``key``, each mapped to its slice count.

    The ``along`` columns distinguish rows with the same key. ``cuts`` is a constant sorted array of (key, *along)
    structs giving the lower bound of each slice.
    """

    key: str
    along: Sequence[str]
    values: Mapping[object, int] = field(default_factory=dict)
    cuts: Column | None = None

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._is_among(self.values)

    def renamed(self, key: str, slice_columns: Sequence[str]) -> "HotKeys":
        """Return the same hot values for use in joins with different column names."""
        return HotKeys(key, slice_columns, self.values)

    def without(self, other: "HotKeys") -> "HotKeys":
        """Return the hot values that are not in ``other``."""
        remaining = {
            value: slice_count
            for value, slice_count in self.values.items()
            if value not in other.values
        }
        return HotKeys(self.key, self.along, remaining)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        *,
        also_on: Sequence[str] = (),
        hot_in_lookup: "HotKeys | None" = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the key, salting hot keys across tasks.

        Only the ``lookup`` rows for hot keys are replicated. An inner join can also salt the keys that are
        skewed on the lookup side, given as ``hot_in_lookup``.
        """
        if how not in (
            ("inner",) if hot_in_lookup else ("inner", "left", "semi", "anti")
        ):
            raise ValueError(f"salting would repeat rows in a {how} join")
        salt_columns = []
        if self.values:
            rows, lookup = self._spread(rows, lookup, "_salt")
            salt_columns.append("_salt")
        if hot_in_lookup and hot_in_lookup.values:
            lookup, rows = hot_in_lookup._spread(lookup, rows, "_lookup_salt")
            salt_columns.append("_lookup_salt")
        return rows.join(lookup, [self.key, *also_on, *salt_columns], how).drop(
            *salt_columns
        )

    def slice_number(self) -> Column:
        """Find the row's slice by binary search in ``cuts``. It is non-decreasing within a hot key, and 0 otherwise."""
        sort_key = struct(self.key, *self.along)
        boundary_count = sum(self.values.values())
        strides = lit(
            [2**power for power in reversed(range(boundary_count.bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(self.cuts, index + stride) <= sort_key, index + stride
            ).otherwise(index)

        return when(self.is_hot(), aggregate(strides, lit(0), advance)).otherwise(0)

    def _spread(
        self, skewed_df: DataFrame, other_df: DataFrame, salt: str
    ) -> tuple[DataFrame, DataFrame]:
        # Round salt counts up to powers of two so each row needs only a few set lookups, however many keys are hot.
        values_by_salt_count = defaultdict(list)
        for value, slice_count in self.values.items():
            values_by_salt_count[2 ** (slice_count - 1).bit_length()].append(value)
        count_exprs = (
            when(self._is_among(values), count)
            for count, values in values_by_salt_count.items()
        )
        salt_count = coalesce(*count_exprs, lit(1))
        # Use a deterministic hash rather than a random salt, so a retried task sends each row to the same partition.
        return (
            skewed_df.withColumn(salt, pmod(F.hash(*self.along), salt_count)),
            other_df.withColumn(salt, explode(sequence(lit(0), salt_count - 1))),
        )

    def _is_among(self, values: Collection[object]) -> Column:
        matches_non_null = col(self.key).isin(
            [value for value in values if value is not None]
        )
        return (
            matches_non_null | col(self.key).isNull()
            if None in values
            else matches_non_null
        )


def find_hot_keys(
    rows: DataFrame,
    key: str,
    slice_columns: Sequence[str] = (),
    smallest_slice: int | None = None,
) -> HotKeys:
    """Detect hot values of ``key`` from a sample whose size is bounded regardless of the size of ``rows``.

    This triggers a count and a scan of the given columns, so pass a materialized table rather than an expensive plan.
    """
    keys_df = rows.select(key, *slice_columns)
    row_count = keys_df.count()
    slice_rows = _rows_per_slice(rows.sparkSession, row_count, smallest_slice)
    if row_count < 2 * slice_rows:
        return HotKeys(key, slice_columns)

    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    hot_key_rows = (
        keys_df.sample(samples_per_slice / slice_rows, seed=0)
        .groupBy(key)
        .agg(sort_array(collect_list(struct(key, *slice_columns))).alias("points"))
        .filter(size("points") >= 2 * samples_per_slice)
        .select(
            key,
            F.filter("points", lambda _, index: index % samples_per_slice == 0).alias(
                "cuts"
            ),
        )
        .select(key, size("cuts"), to_json("cuts"))
        .collect()
    )
    if not hot_key_rows:
        return HotKeys(key, slice_columns)
    # Pass the slice boundaries as one JSON literal, which Spark folds into a constant shared by all tasks and retries.
    values, slice_counts, boundary_lists = zip(*hot_key_rows)
    boundaries = from_json(
        lit(f"[{','.join(boundary_lists)}]"), ArrayType(ArrayType(keys_df.schema))
    )
    return HotKeys(
        key,
        slice_columns,
        dict(zip(values, slice_counts)),
        sort_array(flatten(boundaries)),
    )


def find_hot_values(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> dict[str, HotKeys]:
    """Like `find_hot_keys`, but for several columns with one count and one sample. Supports joins, not windows."""
    row_count = rows.count() if row_count is None else row_count
    slice_rows = _rows_per_slice(rows.sparkSession, row_count, None)
    values_by_key = {key: {} for key in keys}
    if row_count >= 2 * slice_rows:
        samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
        sample = rows.select(*keys).sample(samples_per_slice / slice_rows, seed=0)
        grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in keys)).alias(
            "_key"
        )
        counts = sample.groupingSets([[key] for key in keys], *keys).agg(
            grouping_key, F.count("*").alias("_seen")
        )
        for row in counts.filter(col("_seen") >= 2 * samples_per_slice).collect():
            values_by_key[row["_key"]][row[row["_key"]]] = math.ceil(
                row["_seen"] / samples_per_slice
            )
    return {
        key: HotKeys(key, (), hot_values) for key, hot_values in values_by_key.items()
    }


def _rows_per_slice(spark: SparkSession, row_count: int, smallest: int | None) -> int:
    smallest = smallest or int(
        spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    task_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(
        smallest, math.ceil(row_count / min(SLICES_PER_TASK * task_count, MAX_SLICES))
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a lookup has few enough rows to broadcast. Triggers a count."""
    return lookup.count() <= BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup has few enough rows; otherwise leave it to a shuffle join.

    Intended for lookups that are themselves join results, whose size the planner greatly overestimates.
    """
    return broadcast(lookup) if is_broadcastable(lookup) else lookup
