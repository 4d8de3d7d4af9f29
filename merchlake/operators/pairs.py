"""Exact co-occurrence counts for item pairs, without enumerating every pair in a large basket.

A pair that occurs in ``n`` baskets must occur outside the ``n - 1`` largest baskets of either item (the prefix
filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item is therefore excluded from its largest baskets during
candidate generation, and those baskets are only probed afterwards for the candidates found elsewhere.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from merchlake.operators.frames import union_by_name
from merchlake.operators.picks import top_per_key
from merchlake.operators.skew import HotKeys, find_hot_keys
from merchlake.sources.scratch import materialize

# Maximum number of items to collect into one row. Baskets with more are treated as large.
BLOCK_ITEMS = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_count: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with ``pair_cnt >= min_count``.

    The input (``basket``, ``item``) rows may contain duplicates.
    """
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > block_items)
    )
    if large_baskets.isEmpty():
        return _count_pairs(_generate_small_basket_pairs(basket_items)).filter(
            col("pair_cnt") >= min_count
        )

    hot_keys = find_hot_keys(basket_items, "basket", ["item"])
    with_size = materialize(
        hot_keys.join(basket_items.distinct(), large_baskets, "left")
    )
    large_basket_items = with_size.filter("size IS NOT NULL")
    excluded_items = materialize(
        top_per_key(large_basket_items, "item", [desc("size"), "basket"], min_count)
        .filter(col("position") < min_count)
        .select("basket", "item")
    )
    included_items = large_basket_items.join(
        excluded_items, ["basket", "item"], "anti"
    ).drop("size")
    pairs = union_by_name(
        [
            _generate_small_basket_pairs(with_size.filter("size IS NULL")),
            _generate_block_pairs(included_items, hot_keys, block_items),
        ]
    )
    candidates = materialize(_count_pairs(pairs))
    return (
        union_by_name(
            [
                candidates,
                _count_pairs(
                    _probe_candidate_pairs(
                        candidates, excluded_items, large_basket_items
                    )
                ),
            ]
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("pair_cnt").alias("pair_cnt"))
        .filter(col("pair_cnt") >= min_count)
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("pair_cnt"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("items"))
        .select("items", posexplode("items").alias("index", "item_a"))
        .select(
            "item_a",
            explode(F.slice("items", col("index") + 2, size("items"))).alias("item_b"),
        )
    )


def _generate_block_pairs(
    basket_items: DataFrame, hot_keys: HotKeys, block_items: int
) -> DataFrame:
    """Hash each basket's items into blocks and generate item pairs in a separate group for each pair of blocks."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_items).alias("blocks")
    )
    return (
        hot_keys.join(basket_items, block_counts)
        .withColumn("own", pmod(xxhash64("item"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "basket",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
        )
        .agg(
            collect_list(when(col("own") <= col("other"), col("item"))).alias(
                "low_items"
            ),
            collect_list(when(col("own") >= col("other"), col("item"))).alias(
                "high_items"
            ),
        )
        .select("low", "high", "high_items", explode("low_items").alias("first"))
        .select("low", "high", "first", explode("high_items").alias("second"))
        .filter("low < high OR first < second")
        .select(
            least("first", "second").alias("item_a"),
            greatest("first", "second").alias("item_b"),
        )
    )


def _probe_candidate_pairs(
    candidates: DataFrame, excluded_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket where both items occur but the prefix filter excluded either."""
    both_directions = "inline(array(struct(item_a AS item, item_b AS partner), struct(item_b AS item, item_a AS partner)))"
    return (
        candidates.selectExpr("item_a", "item_b", both_directions)
        .join(excluded_items, "item")
        .join(
            basket_items.selectExpr("basket", "item AS partner"),
            ["basket", "partner"],
            "semi",
        )
        .select("item_a", "item_b", "basket")
        .distinct()
    )
