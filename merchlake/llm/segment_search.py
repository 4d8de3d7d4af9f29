"""Exact inner-product search within a single task, pruned by segment statistics (based on Hwang et al., CVPR 2012).

For a segment of n components, x . y = n mean(x) mean(y) + the dot product of the residuals. By Cauchy-Schwarz, the
magnitude of the residual term is at most n std(x) std(y). Summing over all segments gives lower and upper score bounds.
Shorter segments give tighter bounds, so each pair is checked level by level and scored only if no level prunes it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Segment length shrinks by a factor of REFINEMENT at each level, down to SHORTEST_SEGMENT components.
SHORTEST_SEGMENT, REFINEMENT = 2, 4

# The rounding error in a bound is far below this fraction of the product of the two vector norms.
ROUNDING_TOLERANCE = 1e-9

# Start with small tiles so that the first scores raise the pruning threshold early.
TILE_ANCHORS = 256
FIRST_TILE_ROWS = 128
TILE_ROWS = 2048

# Doubles represent all integers up to this limit exactly, with a safety margin.
EXACT_DOUBLE_LIMIT = 2.0**52

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


class SegmentStats(NamedTuple):
    """Per-segment ``means`` and standard ``deviations`` of each vector, both scaled by sqrt(segment length)."""

    means: np.ndarray
    deviations: np.ndarray


class SummarisedVectors:
    """Integer-valued vectors stored as doubles, with their ids, labels and coarse-to-fine segment statistics."""

    def __init__(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.ids = ids
        self.labels = labels
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        self.levels = [
            _compute_segment_stats(vectors, length)
            for length in segment_lengths(vectors.shape[1])
        ]


class ScoreBands(NamedTuple):
    """Inclusive score ranges to search for each anchor. Unused bands have an empty range."""

    floors: np.ndarray
    ceilings: np.ndarray


def segment_lengths(width: int) -> list[int]:
    """Return the segment length for each level, longest first."""
    lengths = [SHORTEST_SEGMENT]
    while lengths[0] * REFINEMENT < width:
        lengths.insert(0, lengths[0] * REFINEMENT)
    return lengths


def score_bounds(
    left: SegmentStats, right: SegmentStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper score bounds for every pair of left and right vectors."""
    centres = left.means @ right.means.T
    margins = left.deviations @ right.deviations.T
    return centres - margins, centres + margins


def top_k_per_band(
    anchors: SummarisedVectors,
    bands: ScoreBands,
    rows: SummarisedVectors,
    same_label: bool,
    count: int,
) -> np.ndarray:
    """Return up to ``count`` top hits per anchor and band, as (anchor index, band index, row index, score).

    Rows with the anchor's id are excluded. ``same_label`` selects either only rows with the anchor's label or only rows
    with other labels. Hits are ranked by descending score, with ties broken by row index. Scores that overflow int64
    match no band.
    """
    results = [np.empty((0, 4), np.int64)]
    for start in range(0, len(anchors.ids), TILE_ANCHORS):
        batch = np.arange(start, min(start + TILE_ANCHORS, len(anchors.ids)))
        floors = bands.floors[batch]
        ceilings = bands.ceilings[batch]
        top_hits = results[0]
        for tile in _iter_growing_tiles(len(rows.ids)):
            eligible = (anchors.labels[batch, None] == rows.labels[tile]) == same_label
            eligible &= anchors.ids[batch, None] != rows.ids[tile]
            min_scores = floors.min(axis=1)
            max_scores = ceilings.max(axis=1)
            left, right = _prune_pairs(
                anchors, batch, rows, tile, eligible, min_scores, max_scores
            )
            left, right, scores = exact_scores(anchors, left, rows, right)
            # Most scores fall outside all of their anchor's bands, so prefilter with a single range check.
            in_range = np.flatnonzero(
                (min_scores[left - start] <= scores)
                & (scores <= max_scores[left - start])
            )
            left = left[in_range]
            right = right[in_range]
            scores = scores[in_range]
            band, pair = np.nonzero(
                (floors[left - start].T <= scores)
                & (scores <= ceilings[left - start].T)
            )
            top_hits, ranks = _top_k_hits(
                np.vstack(
                    [top_hits, np.c_[left[pair], band, right[pair], scores[pair]]]
                ),
                count,
            )
            # Once a band is full, raise its lower bound to the score of its lowest-ranked hit.
            anchor, band, _, score = top_hits[ranks == count - 1].T
            floors[anchor - start, band] = score
        results.append(top_hits)
    return np.vstack(results)


def exact_scores(
    anchors: SummarisedVectors,
    left: np.ndarray,
    rows: SummarisedVectors,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index pairs and their exact scores, dropping pairs whose score overflows int64."""
    scores = np.zeros(len(left), np.int64)
    is_valid = anchors.norms[left] * rows.norms[right] < EXACT_DOUBLE_LIMIT
    float_safe_pairs = np.flatnonzero(is_valid)
    # Each anchor's pairs are contiguous, so one matrix-vector product scores them without copying the anchor per pair.
    for pairs in np.split(
        float_safe_pairs, np.flatnonzero(np.diff(left[float_safe_pairs], prepend=-1))
    )[1:]:
        scores[pairs] = (
            rows.vectors.take(right[pairs], axis=0) @ anchors.vectors[left[pairs[0]]]
        )
    for pair in np.flatnonzero(~is_valid):
        score = sum(
            int(x) * int(y)
            for x, y in zip(anchors.vectors[left[pair]], rows.vectors[right[pair]])
        )
        if LOWEST <= score <= HIGHEST:
            scores[pair], is_valid[pair] = score, True
    return left[is_valid], right[is_valid], scores[is_valid]


def _compute_segment_stats(vectors: np.ndarray, length: int) -> SegmentStats:
    starts = np.arange(0, vectors.shape[1], length)
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    sum_squares = np.add.reduceat(
        np.square(vectors - np.repeat(means, lengths, axis=1)), starts, axis=1
    )
    return SegmentStats(means * np.sqrt(lengths), np.sqrt(sum_squares))


def _iter_growing_tiles(rows: int) -> Iterator[np.ndarray]:
    start = 0
    while start < rows:
        stop = min(start + min(max(start, FIRST_TILE_ROWS), TILE_ROWS), rows)
        yield np.arange(start, stop)
        start = stop


def _prune_pairs(
    anchors: SummarisedVectors,
    batch: np.ndarray,
    rows: SummarisedVectors,
    tile: np.ndarray,
    candidates: np.ndarray,
    floors: np.ndarray,
    ceilings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that pass the bounds check at every level.

    Anchors and rows with no remaining candidate pairs are dropped before the next level.
    """
    tolerance = ROUNDING_TOLERANCE * anchors.norms[batch] * rows.norms[tile].max()
    limits = np.c_[floors - tolerance, ceilings + tolerance]
    for left, right in zip(anchors.levels, rows.levels):
        anchor_mask = candidates.any(axis=1)
        row_mask = candidates.any(axis=0)
        if not (anchor_mask.all() and row_mask.all()):
            batch, limits, tile, candidates = (
                batch[anchor_mask],
                limits[anchor_mask],
                tile[row_mask],
                candidates[anchor_mask][:, row_mask],
            )
        lower, upper = score_bounds(
            SegmentStats(*(stat[batch] for stat in left)),
            SegmentStats(*(stat[tile] for stat in right)),
        )
        # Negate the exclusion test so that an overflowed bound never prunes a pair.
        candidates &= ~((upper < limits[:, :1]) | (lower > limits[:, 1:]))
    left, right = np.nonzero(candidates)
    return batch[left], tile[right]


def _top_k_hits(hits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` hits per anchor and band, with their zero-based ranks."""
    anchor, band, row, score = hits.T
    hits = hits[np.lexsort((row, ~score, band, anchor))]
    group_keys = hits[:, 0] * (band.max(initial=0) + 1) + hits[:, 1]
    ranks = np.arange(len(hits)) - np.searchsorted(group_keys, group_keys)
    return hits[ranks < count], ranks[ranks < count]
