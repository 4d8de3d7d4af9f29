"""Tests that skew handling distributes hot keys across tasks and matches the standard operators' results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when

from merchlake.operators import skew
from merchlake.operators.picks import top_per_key
from merchlake.operators.skew import broadcast_if_small, find_hot_keys
from merchlake.operators.windows import (
    group_max,
    group_sum,
    with_group_windows,
    previous_row,
    running_sum,
)
from tests.results import assert_same_rows, explain_plan

SLICE_SIZE = 100


@pytest.fixture(scope="module")
def facts(strained):
    """Build skewed rows: a third share key 0 and one time value, a sixth have a null key, and the rest are uniform."""
    return strained.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN 1 + id % 500 END AS key",
        "if(id % 3 = 0, 0, hash(id) % 50) AS time",
        "id",
        "hash(id, 1) % 100 AS value",
    )


@pytest.fixture(scope="module")
def hot(facts):
    return find_hot_keys(facts, "key", ["time", "id"], smallest_slice=SLICE_SIZE)


def test_detects_only_hot_keys(facts, hot):
    assert set(hot.values) == {0, None}
    assert not find_hot_keys(facts, "id", smallest_slice=SLICE_SIZE).values


def test_slice_size_is_bounded(facts, hot):
    max_slice_size = (
        facts.groupBy("key", hot.slice_number()).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 3 * SLICE_SIZE


def test_sliced_windows_match_standard_windows(facts, hot):
    value = col("value")
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    measures = {
        "so_far": running_sum(value),
        "sum": group_sum(value),
        "max": group_max(when(value > 98, value)),
        "previous": previous_row(["time", "id"], "value"),
    }
    expected_df = facts.select(
        "*",
        F.sum(value).over(ordered_window),
        F.sum(value).over(Window.partitionBy("key")),
        F.max(when(value > 98, value)).over(Window.partitionBy("key")),
        lag(struct("time", "id", "value")).over(ordered_window),
    )
    assert_same_rows(
        with_group_windows(facts, hot, measures).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_joins_match_unsalted_joins(strained, facts, hot, how):
    lookup_df = strained.range(400).selectExpr("id % 200 AS key", "id AS detail")
    assert_same_rows(
        hot.join(facts, lookup_df, how).collect(),
        facts.join(lookup_df, "key", how).collect(),
    )


def test_inner_join_supports_salting_both_sides(strained, facts, hot):
    lookup_df = strained.range(900).selectExpr(
        "if(id < 300, id, 3) AS key", "id AS detail"
    )
    lookup_hot_keys = find_hot_keys(
        lookup_df, "key", ["detail"], smallest_slice=SLICE_SIZE
    )

    assert list(lookup_hot_keys.values) == [3]
    salted_df = hot.join(facts, lookup_df, hot_in_lookup=lookup_hot_keys)
    assert_same_rows(salted_df.collect(), facts.join(lookup_df, "key").collect())
    with pytest.raises(ValueError, match="repeat rows"):
        hot.join(facts, lookup_df, "left", hot_in_lookup=lookup_hot_keys)


def test_broadcasts_lookup_only_within_row_threshold(strained, facts, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    assert "BroadcastHashJoin" in explain_plan(
        facts.join(broadcast_if_small(strained.range(10)), "id")
    )
    assert "BroadcastHashJoin" not in explain_plan(
        facts.join(broadcast_if_small(strained.range(11)), "id")
    )


def test_top_per_key_applies_partial_limit_before_shuffle(facts):
    physical_plan = explain_plan(top_per_key(facts, "key", ["value", "id"], 5))
    assert "WindowGroupLimit" in physical_plan
    assert "Partial" in physical_plan
