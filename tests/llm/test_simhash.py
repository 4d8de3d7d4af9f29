import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from merchlake.llm.jobs import simhash_duplicates
from merchlake.llm.simhash import (
    SHARD_ROWS,
    drop_near_duplicates,
    compute_simhash,
    find_hamming_edges,
    build_shard_masks,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    find_connected_components,
    table,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, explain_plan, rows


def plain_fingerprint(text, width=3):
    words = re.findall(rb"[^ \x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + width]), 42)
        for start in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def within_hamming_distance(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def cluster_brute_force(documents):
    ids, texts = zip(*documents)
    fingerprints = list(map(plain_fingerprint, texts))
    return zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        find_connected_components(ids, within_hamming_distance(fingerprints, 3)),
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_very_long_texts(
    scattered, width
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE École",
        "a b c d",
        "x y z " * 50 + "q",
        prose(300_000, 1),
    ]
    for text, fingerprint in (
        table(scattered, enumerate(texts))
        .select("text", compute_simhash("text", width))
        .collect()
    ):
        assert fingerprint % 2**64 == plain_fingerprint(text, width)


def test_corpus_clusters_match_brute_force(spark, small_lake):
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(small_lake, "documents")
    ]
    actual = simhash_duplicates(spark, small_lake).collect()
    assert_same_rows(actual, cluster_brute_force(documents))
    assert len({row.component_id for row in actual}) < len(actual)


def test_handles_null_ids_duplicate_rows_and_large_cluster(scattered):
    long_text = prose(2000, 2)
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "no id at all"),
        (50, long_text),
        (50, long_text),
        (50, "other"),
    ]
    documents += [(100 + n, f"{long_text} {prose(20, n % 30)}") for n in range(150)]
    clusters_df = simhash_duplicates(
        scattered, {"documents": with_conflicting_columns(table(scattered, documents))}
    )
    assert_same_rows(clusters_df.collect(), cluster_brute_force(documents))
    assert (
        clusters_df.filter("component_id = 50").select("fingerprint").distinct().count()
        > 3
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows", "shard_rows", "masks"),
    [
        (3, 4096, 10_000, 1),
        (3, 8, 10_000, 1),
        (3, 4, 60, 4),
        (6, 9, 50, 7),
        (9, 4, 1, 55),
    ],
)
def test_tiling_and_sharding_preserve_connected_components(
    scattered, radius, tile_rows, shard_rows, masks
):
    rng = random.Random(radius)
    fingerprints = {0, 7, 2**64 - 1, 2**64 - 8}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
            )
            fingerprints.add(fingerprint)
    nodes = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()

    edges_df = find_hamming_edges(
        table(scattered, zip(nodes), "node long"), radius, tile_rows, shard_rows
    )

    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for a, b in edges_df.collect():
        adjacency[nodes.index(a), nodes.index(b)] = True
    assert find_connected_components(
        nodes, adjacency | adjacency.T
    ) == find_connected_components(
        nodes, within_hamming_distance(list(fingerprints), radius)
    )
    assert len(build_shard_masks(len(nodes), radius, shard_rows)) == masks
    assert not re.search("CartesianProduct|NestedLoopJoin", explain_plan(edges_df))


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("count", [0, 10**5, 10**8, 5 * 10**10, 10**14])
def test_fingerprints_within_radius_match_on_at_least_one_mask(count, radius):
    masks = np.array(build_shard_masks(count, radius), np.uint64)
    bit_flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    assert ((bit_flips[:, None] & masks) == 0).any(axis=1).all()


@pytest.mark.parametrize("count", [10**6, 10**9, 5 * 10**10, 10**12])
def test_mask_width_bounds_expected_shard_size(count):
    masks = build_shard_masks(count)
    assert len(masks) <= 10
    assert all(count / 2 ** mask.bit_count() <= SHARD_ROWS for mask in masks)


def test_clique_is_reduced_to_spanning_tree(spark):
    clique_df = table(spark, ((1 << bit,) for bit in range(63)), "node long")
    assert find_hamming_edges(clique_df).distinct().count() == 62


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(scattered):
    long_text = prose(3000, 3)
    documents = [
        (7, long_text),
        (5, long_text.upper() + " end"),
        (5, long_text.upper() + " end"),
        (None, long_text),
    ]
    documents += [
        (5, "another text with this id"),
        (None, "no id"),
        (None, "no id"),
        (9, None),
        (8, " "),
    ]
    input_df = with_conflicting_columns(table(scattered, documents))

    deduplicated_df = drop_near_duplicates(input_df)

    assert deduplicated_df.dtypes == input_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == [
        documents[1],
        documents[4],
        (8, " "),
        (None, "no id"),
    ]


def test_handles_empty_input(spark):
    assert (
        cluster_by_simhash(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )
