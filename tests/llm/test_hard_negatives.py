import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from merchlake.llm import segment_search
from merchlake.llm.hard_negatives import mine_hard_negatives
from merchlake.llm.jobs import hard_negative_triples
from merchlake.llm.segment_search import (
    HIGHEST,
    LOWEST,
    ScoreBands,
    SummarisedVectors,
    top_k_per_band,
    score_bounds,
)
from tests.llm.corpora import assert_matches_sql, table, with_conflicting_columns
from tests.results import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def mine_negatives_brute_force(vectors, anchor_stride):
    valid_vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in vectors
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id, (anchor_vector, label) in valid_vectors.items():
        if anchor_id % anchor_stride == 0:
            scores = {
                vec_id: sum(x * y for x, y in zip(anchor_vector, vector))
                for vec_id, (vector, _) in valid_vectors.items()
            }
            ranked_ids = sorted(
                scores.keys() - {anchor_id},
                key=lambda vec_id: (-scores[vec_id], vec_id),
            )
            ranked_ids = [
                vec_id for vec_id in ranked_ids if LOWEST <= scores[vec_id] <= HIGHEST
            ]
            for positive_id in [
                vec_id for vec_id in ranked_ids if valid_vectors[vec_id][1] == label
            ][:5]:
                positive_score = scores[positive_id]
                negative_ids = [
                    vec_id
                    for vec_id in ranked_ids
                    if valid_vectors[vec_id][1] != label
                    and 80 * positive_score
                    <= 100 * scores[vec_id]
                    <= 100 * positive_score
                ]
                yield from (
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        vec_id,
                        positive_score,
                        scores[vec_id],
                    )
                    for rank, vec_id in enumerate(negative_ids[:5], 1)
                )


def test_matches_reference_sql(spark, small_lake):
    assert_matches_sql(
        hard_negative_triples(spark, small_lake), small_lake, "hard_negative_triples"
    )


@pytest.mark.parametrize(("width", "block_numbers"), [(3, 300), (37, 9000)])
def test_matches_brute_force_for_any_block_size(scattered, width, block_numbers):
    rng = np.random.default_rng(width)
    # Coarsely quantized components produce many tied scores, and a third of the rows share the same vector.
    matrix = rng.integers(-3, 4, (1200, width)) / 256
    matrix[::3] = matrix[0]
    vectors = [
        (n - 100, vector.tolist(), int(rng.integers(4)))
        for n, vector in enumerate(matrix)
    ]

    input_df = table(scattered, vectors, VECTORS_SCHEMA)
    result_df = mine_hard_negatives(
        input_df, expr("vec_id % 4 = 0"), block_numbers=block_numbers
    )

    assert_same_rows(result_df.collect(), mine_negatives_brute_force(vectors, 4))


def test_score_band_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79, 6: 80, 7: -10, 8: -9, 9: -10}
    vectors = [
        (0, [1 / 256], 0),
        *((n, [score / 256], int(n not in (1, 7))) for n, score in scores.items()),
    ]
    result_df = mine_hard_negatives(
        table(spark, vectors, VECTORS_SCHEMA), expr("vec_id = 0")
    )
    assert rows(result_df) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
        (0, 1, 3, 6, 100, 80),
    ]


def test_handles_edge_case_rows(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [0.5],
        [0.4, 0.1, 9.0],
        [-1e-9, 1.0],
    ]
    edge_cases += [
        [1e12 + 1 / 256, 3.0],
        [0.9e12, -0.7],
        [1e200, 1e200],
        [1e200, -1e200],
        [0.45, 0.45],
    ]
    vectors = [(n, edge_cases[n // 2], n % 2) for n in range(2 * len(edge_cases))]
    vectors += [(50, [0.5, 0.2], 0)] * 3 + [
        (None, [0.5, 0.2], 1),
        (51, [0.5, 0.2], None),
        (52, [1.0, 1.0], 7),
    ]

    actual = mine_hard_negatives(
        with_conflicting_columns(table(spark, vectors, VECTORS_SCHEMA)), lit(True)
    ).collect()

    assert max(row.negative_score for row in actual) > 2**53
    assert_same_rows(actual, mine_negatives_brute_force(vectors, 1))


def test_handles_empty_input_and_no_anchors(spark):
    assert (
        hard_negative_triples(
            spark, {"embeddings": table(spark, [], VECTORS_SCHEMA)}
        ).collect()
        == []
    )
    assert (
        hard_negative_triples(
            spark, {"embeddings": table(spark, [(1, [1.0], 0)], VECTORS_SCHEMA)}
        ).collect()
        == []
    )


@pytest.mark.parametrize("width", [1, 2, 9, 64, 200])
def test_score_bounds_hold_and_tighten_at_each_level(width):
    matrix = np.random.default_rng(width).integers(-200, 200, (60, width)).astype(float)
    vectors = SummarisedVectors(np.arange(60), np.zeros(60), matrix)
    scores = matrix @ matrix.T
    previous_gap = np.inf
    for level in vectors.levels:
        lower, upper = score_bounds(level, level)
        assert (lower <= scores + 1e-6).all() and (scores <= upper + 1e-6).all()
        assert (upper - lower <= previous_gap + 1e-6).all()
        previous_gap = upper - lower


@pytest.mark.parametrize(("spread", "most_scored"), [(0.2, 0.06), (100, 0.5)])
def test_pruning_skips_most_exact_scores_without_losing_recall(
    monkeypatch, spread, most_scored
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 64))[rng.integers(100, size=20_000)] + rng.normal(
        0, spread, (20_000, 64)
    )
    matrix = np.floor(256 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    candidates = SummarisedVectors(np.arange(20_000), np.zeros(20_000), matrix)
    anchors = SummarisedVectors(np.full(300, -1), np.zeros(300), matrix[:300])
    scored_pair_counts = []
    exact_scores = segment_search.exact_scores

    def exact_scores_spy(anchors, anchor_indices, *args):
        scored_pair_counts.append(len(anchor_indices))
        return exact_scores(anchors, anchor_indices, *args)

    monkeypatch.setattr(segment_search, "exact_scores", exact_scores_spy)
    hits = top_k_per_band(
        anchors,
        ScoreBands(np.full((300, 1), LOWEST), np.full((300, 1), HIGHEST)),
        candidates,
        True,
        5,
    )

    assert (
        hits[:, 2].reshape(300, 5).tolist()
        == np.argsort(-matrix[:300] @ matrix.T, kind="stable")[:, :5].tolist()
    )
    assert sum(scored_pair_counts) < most_scored * 300 * 20_000
