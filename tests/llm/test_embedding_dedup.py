import math

import numpy as np
import pyarrow as pa
import pytest

from merchlake.llm.embedding_dedup import Cells, cluster_embeddings
from merchlake.llm.jobs import embedding_duplicates
from tests.llm.corpora import (
    assert_matches_sql,
    find_connected_components,
    table,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_matches_reference_sql(spark, small_lake):
    assert_matches_sql(
        embedding_duplicates(spark, small_lake), small_lake, "embedding_duplicates"
    )


@pytest.mark.parametrize(
    ("width", "min_cosine", "cell_rows"),
    [(3, 0.995, 20), (6, 0.9, 50), (64, 0.9, 64), (6, 0.9, 4096)],
)
def test_finds_each_similar_pair_exactly_once_across_cells(
    scattered, width, min_cosine, cell_rows
):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(500, width))
    near_threshold = base_vectors[:150] + 0.48 * rng.normal(size=(150, width))
    dense_cluster = base_vectors[0] + 0.02 * rng.normal(size=(350, width))
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            np.tile(base_vectors[1], (200, 1)),
            3 * base_vectors[:20],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine

    result_df = cluster_embeddings(
        table(scattered, zip(ids, vectors.tolist()), VECTORS_SCHEMA),
        min_cosine,
        cell_rows,
    )

    assert_same_rows(
        result_df.collect(),
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            find_connected_components(ids, adjacency),
        ),
    )


@pytest.mark.parametrize(
    ("cell_rows", "seed"), [(1, 0), (1, 1), (2, 2), (2, 3), (3, 4), (3, 5)]
)
def test_empty_cells_do_not_affect_result(spark, cell_rows, seed):
    vectors = np.random.default_rng(seed).normal(size=(400, 3))
    ids = list(range(400))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9

    result_df = cluster_embeddings(
        table(spark, zip(ids, vectors.tolist()), VECTORS_SCHEMA), cell_rows=cell_rows
    )

    assert_same_rows(
        result_df.collect(),
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            find_connected_components(ids, adjacency),
        ),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vectors = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-310, 0.0]),
        (None, [2.0, 0.1]),
    ]
    vectors += [
        (30, [0.0, 1.0]),
        (30, [0.0, 1.0]),
        (31, [0.0, 1.0, 0.0]),
        (None, [-1.0, -1.0]),
    ]
    # Vectors 40 and 41 have a cosine similarity of exactly 0.9; 40 and 42 fall just below that threshold.
    vectors += [
        (40, [3.0, 1.0, 0.0]),
        (41, [3.0, 0.0, 1.0]),
        (42, [3.0, 0.0, -1.000000001]),
        (50, [1.0] * 5000),
    ]

    result_df = cluster_embeddings(
        with_conflicting_columns(table(spark, vectors, VECTORS_SCHEMA)), cell_rows=2
    )

    assert rows(result_df) == [
        *((vec_id, 0, vec_id) for vec_id in range(12)),
        *[(20, 3, 20), (21, 3, 20), (22, 3, 20), (30, 1, 30), (30, 1, 30), (31, 0, 31)],
        *[
            (40, 1, 40),
            (41, 1, 40),
            (42, 0, 42),
            (50, 0, 50),
            (None, 0, None),
            (None, 3, 20),
        ],
    ]


def test_cosine_threshold_is_accurate_beyond_single_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(400, 400)))[0]
    cosines = 0.9 + np.resize([1e-12, -1e-12], 200)[:, None]
    vectors = np.vstack(
        [basis[:200], cosines * basis[:200] + np.sqrt(1 - cosines**2) * basis[200:]]
    )

    result_df = cluster_embeddings(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), cell_rows=50
    )

    assert rows(result_df) == [
        (n, 0, n) if n % 2 else (n, 1, n % 200) for n in range(400)
    ]


def test_only_vectors_near_a_boundary_are_replicated():
    cells = Cells(
        np.eye(2),
        radii=np.array([0.77, 0.77]),
        first=np.arange(3),
        lanes=np.ones(2, int),
        reach=0.2,
    )
    vectors = {
        "node": [1, 2, 3],
        "embedding": [[1.0, 0.1], [0.1, 1.0], [0.9, 1.0]],
        "pivot": [0, 1, 1],
    }
    assignments = pa.Table.from_batches(
        cells.deal(
            [pa.record_batch(vectors | {"copies": [1, 1, 1], "salt": [0, 0, 0]})]
        )
    )
    assert sorted(zip(*assignments.select(["node", "lane"]).to_pydict().values())) == [
        (1, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    ]


def test_handles_empty_and_all_invalid_input(spark):
    assert cluster_embeddings(table(spark, [], VECTORS_SCHEMA)).collect() == []
    assert rows(cluster_embeddings(table(spark, [(1, None)], VECTORS_SCHEMA))) == [
        (1, 0, 1)
    ]
