"""Test the graph and pair operators against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from merchlake.operators.graphs import (
    connected_components,
    expand_to_leaves,
    find_roots,
)
from merchlake.operators.pairs import find_frequent_pairs
from tests.results import assert_same_rows, rows


def test_find_roots_handles_long_chain_and_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 301)]
    cyclic_edges = [
        (1000, 1000),
        (1001, 1002),
        (1002, 1003),
        (1003, 1001),
        (1004, 1003),
    ]

    roots_df = find_roots(
        spark.createDataFrame(chain_edges + cyclic_edges, "node bigint, parent bigint")
    )

    assert rows(roots_df) == [(node, 0, node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cyclic_edges
    ]


def test_connected_components_handles_shuffled_path_star_and_cycles(strained):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (400, 400),
        (501, 500),
        (500, 501),
    ]

    components_df = connected_components(
        strained.createDataFrame(edges, "a bigint, b bigint")
    )

    assert dict(rows(components_df)) == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 300), 200
    ) | {501: 500}
    assert components_df.count() == 199


def test_expand_to_leaves_matches_path_enumeration(strained):
    rng = random.Random(2)
    # Layers of five nodes; each node has three children in the next two layers.
    edges = [
        (node, node // 5 * 5 + rng.randrange(5, 15), rng.randrange(4))
        for node in [*range(20)] * 3
    ]
    cyclic_edges = [
        (100, 101, 2),
        (101, 100, 2),
        (101, 24, 1),
        (102, 100, 1),
        (102, 0, 1),
        (103, 103, 1),
    ]
    children = defaultdict(list)
    for parent, child, weight in edges:
        children[parent].append((child, weight))

    def iter_leaf_paths(node):
        if node not in children:
            yield node, 1, 0
        for child, weight in children.get(node, ()):
            yield from (
                (leaf, weight * subpath_weight, depth + 1)
                for leaf, subpath_weight, depth in iter_leaf_paths(child)
            )

    expected = {}
    for parent in children:
        for leaf, weight, depth in iter_leaf_paths(parent):
            acc = expected.get((parent, leaf), (0, 0, 0))
            expected[parent, leaf] = (acc[0] + weight, acc[1] + 1, max(acc[2], depth))

    expanded_df, cyclic_df = expand_to_leaves(
        strained.createDataFrame(
            edges + cyclic_edges, "parent long, child long, weight long"
        )
    )

    assert rows(expanded_df) == sorted(
        pair + metrics for pair, metrics in expected.items()
    )
    assert rows(cyclic_df) == [(100,), (101,), (102,), (103,)]


@pytest.mark.parametrize("min_count", [1, 3])
def test_pair_counts_are_exact_when_large_baskets_are_split(strained, min_count):
    rng = random.Random(3)
    baskets = [
        rng.choices(range(40), k=size)
        for size in (1, 2, 3, 4, 5) * 12 + (9, 20, 30, 30, 60, 90)
    ]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )

    pairs_df = find_frequent_pairs(
        strained.createDataFrame(basket_items, "basket long, item long"),
        min_count,
        block_items=5,
    )

    assert_same_rows(
        pairs_df.collect(),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_count],
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (3, 7)], large_basket_df.schema
    )
    assert rows(find_frequent_pairs(large_basket_df.union(small_baskets_df), 3)) == [
        (5, 6, 3)
    ]
