"""Detect near-duplicate vectors with an exact metric range join.

On the unit sphere, a cosine similarity of at least t is equivalent to a distance of at most sqrt(2 - 2t). Vectors are
partitioned into cells by nearest pivot and replicated to other cells that the triangle inequality cannot prune. Each
cell compares its own vectors (the build side) with each other and with the replicas (the probe side, flagged by
``visitor``). Pivots affect only performance: every pair is found exactly once. Pruning eliminates most comparisons
for clustered vectors, and almost none for uniformly distributed high-dimensional ones.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from merchlake.llm.arrays import lengths_to_offsets, concat_ranges, to_struct_array
from merchlake.llm.columns import apply_in_chunks
from merchlake.llm.frames import bounded_sample
from merchlake.llm.groups import UnionFind, propagate_component_min
from merchlake.operators.skew import find_hot_keys
from merchlake.sources.scratch import materialize, working_folder

MIN_COSINE = 0.9

# Cell size grows with the corpus to reduce replication, up to the number of vector elements a task should hold.
MIN_CELL_ROWS, MAX_CELL_NUMBERS = 4096, 1 << 22

# A cell with more probes per build row than this is salted into several buckets ("lanes"), each sized for one task.
PROBES_PER_ROW = 16

# Pivots are sent to every task, so cap both their count and their total number of elements.
MAX_PIVOTS, MAX_PIVOT_NUMBERS = 8192, 1 << 22

# Number of elements in a task's working matrices.
PRODUCTS_AT_ONCE = 1 << 20

# Rounding tolerances: for distances when pruning cells, and for cosines when selecting pairs to recheck individually.
DISTANCE_SLACK, COSINE_SLACK = 1e-6, 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int | None = None,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return each row's ``vec_id``, match count (``n_links``) and smallest connected id (``component_id``).

    Rows match if the cosine similarity of their ``embedding`` is at least ``min_cosine`` in double precision. Vectors
    that are null, empty or zero, or contain a null or non-finite value, never match, nor do vectors of different
    lengths. Duplicate rows match each other. Rows with a null id match normally, and a component with only null ids
    has a null ``component_id``. Other columns are ignored, and empty input gives empty output. ``cell_rows`` affects
    only performance. The result is backed by tables in ``scratch_dir``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"the cosine must be above 0 and at most 1, not {min_cosine}")
    vector_hash = apply_in_chunks(
        coalesce("embedding", array()), lambda: _hash_vectors, "string"
    )
    digest = when(_is_valid_vector(col("embedding")), vector_hash)
    hashed_df = vectors.select(
        "vec_id",
        "embedding",
        digest.alias("digest"),
        spark_partition_id().alias("origin"),
    )

    with working_folder(vectors.sparkSession) as temp_dir:
        # Deduplicate so identical vectors are compared once, keeping their count. Materialise to make node ids stable.
        distinct_df = materialize(
            hashed_df.filter(_is_valid_vector(col("embedding")))
            .groupBy("digest")
            .agg(
                F.first("embedding").alias("embedding"),
                F.min("vec_id").alias("least"),
                F.count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id()),
            temp_dir,
        )
        matches_df = materialize(
            _range_join(distinct_df, min_cosine, cell_rows, temp_dir), temp_dir
        )
        match_counts_df = matches_df.groupBy("node").agg(
            F.sum("linked").alias("linked")
        )
        nodes_df = distinct_df.join(match_counts_df, "node", "left").selectExpr(
            "node", "digest", "least", "copies - 1 + coalesce(linked, 0) AS n_links"
        )
        components_df = propagate_component_min(
            nodes_df, matches_df.selectExpr("node AS a", "root AS b"), scratch_dir
        )

    members_df = materialize(hashed_df.drop("embedding"), scratch_dir)
    return (
        find_hot_keys(members_df, "digest", ["vec_id", "origin"])
        .join(members_df, components_df, "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(least, vec_id) AS component_id",
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (is_finite & exists(vector, lambda x: x != 0)).eqNullSafe(True)


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each vector's doubles. Spark's built-in would require casting each value to a string."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy()).tolist()
    return pa.array(
        [
            hashlib.sha256(values[start:stop]).hexdigest()
            for start, stop in pairwise(offsets)
        ]
    )


def _range_join(
    df: DataFrame, min_cosine: float, cell_rows: int | None, scratch_dir: str
) -> DataFrame:
    """Self-join vectors by cosine similarity, returning (``node``, ``linked``, ``root``) rows.

    Summing ``linked`` gives a node's match count, and the node-to-root edges define the connected components.
    """
    count, dim = df.select(
        F.count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    cell_rows = cell_rows or min(
        max(MIN_CELL_ROWS, 16 * math.isqrt(count)), math.ceil(MAX_CELL_NUMBERS / dim)
    )
    pivots = (
        _sample_pivots(df, 2 * count // cell_rows, dim) if count else np.ones((1, 1))
    )
    chunk_size = dim * PRODUCTS_AT_ONCE // max(pivots.shape)
    nearest = apply_in_chunks(
        col("embedding"),
        lambda: partial(_nearest_pivot, pivots),
        "pivot long, distance double",
        chunk_size,
    )
    assigned_df = materialize(
        df.select("node", "copies", "embedding", nearest.alias("nearest")), scratch_dir
    )
    assigned_df = assigned_df.select(
        "node", "copies", "embedding", "nearest.*", xxhash64("node").alias("salt")
    )

    sizes, radii = _aggregate_by_pivot(
        assigned_df, len(pivots), F.count("*"), F.max("distance")
    )
    search_radius = math.sqrt(2 - 2 * min_cosine) + DISTANCE_SLACK
    cells = Cells(
        pivots,
        radii,
        lengths_to_offsets(np.ceil(sizes / cell_rows).astype(int)),
        np.ones(len(pivots), int),
        search_radius,
    )
    # Only about half of the vectors in range probe a cell; the cell's own vectors probe the cells of the rest.
    if count > (lane_capacity := 2 * PROBES_PER_ROW * cell_rows):
        candidate_counts_df = assigned_df.mapInArrow(
            cells.count_in_reach, "pivot long, vectors long"
        )
        (candidate_counts,) = _aggregate_by_pivot(
            candidate_counts_df, len(pivots), F.sum("vectors")
        )
        cells = replace(
            cells,
            lanes=np.maximum(np.ceil(candidate_counts / lane_capacity), 1).astype(int),
        )

    vector_type = assigned_df.schema["embedding"].dataType.simpleString()
    return (
        assigned_df.mapInArrow(
            cells.deal,
            f"lane long, visitor boolean, node long, copies long, embedding {vector_type}",
        )
        .repartition("lane")
        .sortWithinPartitions("lane", "visitor")
        .mapInArrow(
            partial(_join_cells, min_cosine, cells.first[-1]),
            "node long, linked long, root long",
        )
    )


def _sample_pivots(df: DataFrame, target_count: int, dim: int) -> np.ndarray:
    """Return a bounded sample of the vectors, normalised to unit length."""
    sample_df = bounded_sample(
        df.select("embedding"),
        max(1, min(target_count, MAX_PIVOTS, MAX_PIVOT_NUMBERS // dim)),
    )
    return _l2_normalise(
        _to_scaled_matrix(sample_df.toArrow()["embedding"].combine_chunks(), dim)
    )


def _aggregate_by_pivot(df: DataFrame, pivots: int, *aggregates: Column) -> np.ndarray:
    """Collect each aggregate into an array indexed by pivot."""
    result = np.zeros((len(aggregates), pivots))
    for pivot, *values in df.groupBy("pivot").agg(*aggregates).collect():
        result[:, pivot] = values
    return result


def _nearest_pivot(pivots: np.ndarray, vectors: pa.Array) -> pa.Array:
    cosines = _l2_normalise(_to_scaled_matrix(vectors, pivots.shape[1])) @ pivots.T
    return to_struct_array(
        pivot=cosines.argmax(axis=1), distance=_cosine_to_euclidean(cosines.max(axis=1))
    )


@dataclass(frozen=True)
class Cells:
    """Partitioning scheme for a range join with search radius ``reach``.

    Pivot p's region has radius ``radii[p]`` and is split evenly into the cells from ``first[p]`` up to but excluding
    ``first[p + 1]``, each with ``lanes[p]`` lanes (salt buckets). This bounds the work per task regardless of skew on
    the build or probe side. Lane l of cell c has id c + l * (number of cells).
    """

    pivots: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    lanes: np.ndarray
    reach: float

    def count_in_reach(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the partition's vectors that may lie within the search radius of each pivot's region."""
        counts = np.zeros(len(self.pivots), np.int64)
        for chunk in self._chunks(batches):
            counts += self._within_reach(
                chunk["embedding"], chunk["pivot"].to_numpy()
            ).sum(axis=0)
        yield pa.record_batch({"pivot": np.arange(len(counts)), "vectors": counts})

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each vector to all lanes of its own cell, and to one lane of each candidate cell it probes."""
        for chunk in self._chunks(batches):
            pivot_ids = chunk["pivot"].to_numpy()
            salt = chunk["salt"].to_numpy()
            cell_counts = np.diff(self.first)
            own_cell = self.first[pivot_ids] + salt % cell_counts[pivot_ids]
            rows = np.repeat(np.arange(len(pivot_ids)), self.lanes[pivot_ids])
            yield self._sent(
                chunk,
                rows,
                own_cell[rows],
                concat_ranges(np.zeros_like(pivot_ids), self.lanes[pivot_ids]),
                visitor=False,
            )

            rows, regions = np.nonzero(
                self._within_reach(chunk["embedding"], pivot_ids)
            )
            target_cell = concat_ranges(self.first[regions], cell_counts[regions])
            rows, lane = np.repeat(
                [rows, (salt[rows] >> 32) % self.lanes[regions]],
                cell_counts[regions],
                axis=1,
            )
            # Probe each pair of cells in one direction only, so a cell is probed by about half of its neighbours.
            cell_offset = target_cell - own_cell[rows]
            should_probe = (cell_offset != 0) & (
                (cell_offset > 0) == (cell_offset % 2 == 0)
            )
            yield self._sent(
                chunk,
                rows[should_probe],
                target_cell[should_probe],
                lane[should_probe],
                visitor=True,
            )

    def _chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_rows = max(
            1,
            4
            * PRODUCTS_AT_ONCE
            // (max(self.first[-1], len(self.pivots)) * self.pivots.shape[1]),
        )
        return (
            batch.slice(start, chunk_rows)
            for batch in batches
            for start in range(0, len(batch), chunk_rows)
        )

    def _sent(
        self,
        chunk: pa.RecordBatch,
        rows: np.ndarray,
        cell: np.ndarray,
        lane: np.ndarray,
        visitor: bool,
    ) -> pa.RecordBatch:
        payload_cols = {
            name: chunk[name].take(rows) for name in ("node", "copies", "embedding")
        }
        routing_cols = {
            "lane": cell + lane * self.first[-1],
            "visitor": np.full(len(rows), visitor),
        }
        return pa.record_batch(routing_cols | payload_cols)

    def _within_reach(self, vectors: pa.Array, pivot_ids: np.ndarray) -> np.ndarray:
        """For each vector x and pivot q, check whether some y in q's region may lie within search radius r of x.

        With p as x's own pivot, the triangle inequality gives d(x, q) <= r + d(y, q) <= r + radius(q), and since
        y is nearer to q than to p, d(x, q) <= d(x, p) + 2r. In Euclidean space the second bound can be tightened:
        x must lie within r of the hyperplane bisecting p and q.
        """
        cosines = (
            _l2_normalise(_to_scaled_matrix(vectors, self.pivots.shape[1]))
            @ self.pivots.T
        )
        own_cosine = cosines[np.arange(len(pivot_ids)), pivot_ids, None]
        max_distance = self.reach + np.minimum(
            self.radii, _cosine_to_euclidean(own_cosine) + self.reach
        )
        pivot_distances = (
            _cosine_to_euclidean(self.pivots[pivot_ids] @ self.pivots.T)
            + DISTANCE_SLACK
        )
        return (_cosine_to_euclidean(cosines) <= max_distance) & (
            own_cosine - cosines <= self.reach * pivot_distances
        )


def _join_cells(
    min_cosine: float, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one cell's build side at a time and stream probes against it. Its first lane also runs the self-join."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_keys = 2 * batch["lane"].to_numpy() + batch["visitor"].to_numpy(
                zero_copy_only=False
            )
            for group_key, start, count in zip(
                *np.unique(group_keys, return_index=True, return_counts=True)
            ):
                yield group_key, batch.slice(start, count)

    cell = current_lane = None
    for group_key, group in groupby(split_batches(), itemgetter(0)):
        lane, is_probe = divmod(group_key, 2)
        if not is_probe:
            cell = _Cell(
                pa.concat_batches([build_batch for _, build_batch in group]), min_cosine
            )
            current_lane = lane
            if lane < cells:
                yield from cell.match(cell.residents, visiting=False)
        # Vectors are hash-partitioned across a region's cells, so a cell can have probe rows but no build rows.
        elif lane == current_lane:
            for _, probe_batch in group:
                yield from cell.match(probe_batch, visiting=True)


class _Cell:
    def __init__(self, build_batch: pa.RecordBatch, min_cosine: float) -> None:
        self.residents = build_batch
        self._min_cosine = min_cosine
        self._lengths = pc.list_value_length(build_batch["embedding"]).to_numpy()
        self._vectors = _to_scaled_matrix(build_batch["embedding"], self._lengths.max())
        self._units = _l2_normalise(self._vectors)
        self._rough_units = self._units.astype(np.float32)

    def match(self, probes: pa.RecordBatch, visiting: bool) -> Iterator[pa.RecordBatch]:
        """Yield match counts and a spanning forest for the matched vectors, without emitting individual pairs."""
        probes = probes.filter(
            pc.less_equal(
                pc.list_value_length(probes["embedding"]), self._lengths.max()
            )
        )
        num_build_rows = len(self.residents)
        nodes, copies = (
            np.concatenate([self.residents[name], probes[name]])
            for name in ("node", "copies")
        )
        union_find = UnionFind(len(nodes))
        counts = np.zeros(len(nodes), np.int64)
        chunk_rows = max(1, PRODUCTS_AT_ONCE // max(self._vectors.shape))
        for start in range(0, len(probes), chunk_rows):
            probe_idx, build_idx = self._pairs(
                probes["embedding"].slice(start, chunk_rows)
            )
            probe_idx += num_build_rows + start
            union_find.link(probe_idx, build_idx)
            np.add.at(
                counts,
                probe_idx,
                copies[build_idx] * (nodes[probe_idx] != nodes[build_idx]),
            )
            if visiting:
                np.add.at(counts, build_idx, copies[probe_idx])
        roots = nodes[union_find.roots]
        yield pa.record_batch({"node": nodes, "linked": counts, "root": roots}).filter(
            (counts > 0) | (roots != nodes)
        )

    def _pairs(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vectors = _to_scaled_matrix(embeddings, self._vectors.shape[1])
        unit_vectors = _l2_normalise(vectors)
        candidates = self._may_match(unit_vectors)
        cosines = (unit_vectors[candidates] @ self._units.T).ravel()
        pair_idx = np.flatnonzero(cosines >= self._min_cosine - COSINE_SLACK)
        probe_idx = candidates[pair_idx // len(self._units)]
        build_idx = pair_idx % len(self._units)
        is_match = (
            pc.list_value_length(embeddings).to_numpy()[probe_idx]
            == self._lengths[build_idx]
        )
        # Matrix multiplication rounds differently across tiles, so recheck borderline pairs for deterministic results.
        for i in np.flatnonzero(cosines[pair_idx] < self._min_cosine + COSINE_SLACK):
            x = vectors[probe_idx[i]]
            y = self._vectors[build_idx[i]]
            is_match[i] &= (
                math.fsum(x * y) / math.sqrt(math.fsum(x * x) * math.fsum(y * y))
                >= self._min_cosine
            )
        return probe_idx[is_match], build_idx[is_match]

    def _may_match(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the row indices that pass a cheap float32 prefilter. This saves work as most probes have no match.

        The rounding error in the dot product of two n-dimensional unit vectors is at most about (n + 2) / 2 epsilons.
        """
        tolerance = (unit_vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        max_cosines = (unit_vectors.astype(np.float32) @ self._rough_units.T).max(
            axis=1
        )
        return np.flatnonzero(max_cosines.astype(float) >= self._min_cosine - tolerance)


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
