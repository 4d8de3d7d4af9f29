"""Hard negative mining for retrieval models: find rows with a different label that score just below a positive.

Negatives that outscore a positive are often mislabelled, and easy ones add no training signal, so negatives are drawn
from a score band just below each positive. Vectors are quantised to integers, which makes scores and ties exact.

Positives and negatives use the same exact top-k search. Anchors and rows are hash-partitioned into blocks of bounded
size. Each pair of blocks is one grid cell, which prunes most pairs using segment summaries (see
`merchlake.llm.segment_search`) and emits only the top hits per anchor. The summaries are computed inside the task:
they are cheap relative to the search, but larger than the vectors, so they would inflate the shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from merchlake.llm.frames import group_round_robin
from merchlake.llm.segment_search import (
    HIGHEST,
    LOWEST,
    ScoreBands,
    SummarisedVectors,
    top_k_per_band,
)
from merchlake.sources.scratch import materialize, working_folder

NUM_POSITIVES = NEGATIVES = 5
MIN_PERCENT, MAX_PERCENT = 80, 100
SCALE = 256

# Target number of vector elements per block, about 40 MB including their summaries.
BLOCK_ELEMENTS = 1 << 21

HIT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "band", "row_id", "score"), pa.int64())
)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NEGATIVES,
    min_percent: int = MIN_PERCENT,
    max_percent: int = MAX_PERCENT,
    scale: int = SCALE,
    block_numbers: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Mine hard negatives for the top positives of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` selects the anchor rows. The result has
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The score is the inner product with the anchor after quantising each component x to floor(``scale`` * x). Rows are
    ranked by descending score, with ties broken by the smaller id. An anchor's positives are the top ``num_positives``
    other rows with its label. Each gets the top ``num_negatives`` rows with a different label that score between
    ``min_percent`` and ``max_percent`` of its own score, so a positive that scores below zero gets none.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the smallest by label and vector. Short or empty vectors are zero-padded, and pairs whose score
    overflows 64 bits are skipped. Other columns are ignored, and empty input gives empty output. ``block_numbers``, the
    target number of vector elements per block, affects only performance.
    """
    if min(num_positives, num_negatives) < 1 or not 0 <= min_percent <= max_percent:
        raise ValueError(
            "mining needs at least one positive and negative, and a band of percentages from 0 upwards"
        )
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    row = struct(
        col("label").cast("string").alias("label"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )

    with working_folder(vectors.sparkSession) as scratch:
        deduplicated = valid_vectors.groupBy(
            col("vec_id").cast("long").alias("id")
        ).agg(F.min(row).alias("row"))
        rows = materialize(deduplicated.select("id", "row.*"), scratch)
        grid = _Grid.fitting(rows, scale, block_numbers)
        anchors = rows.where("is_anchor").drop("is_anchor")

        unbounded_anchors = anchors.withColumns(
            {"floors": array(lit(LOWEST)), "ceilings": array(lit(HIGHEST))}
        )
        positive_hits = materialize(
            grid.search(unbounded_anchors, same_label=True, count=num_positives),
            scratch,
        )
        scores = sort_array(collect_list(struct("rank", "score")))["score"].alias(
            "scores"
        )
        positive_scores = positive_hits.groupBy(col("anchor_id").alias("id")).agg(
            scores
        )
        banded_anchors = anchors.join(positive_scores, "id").select(
            *anchors.columns,
            transform(
                "scores",
                lambda score: _clamp_score(ceil(_percent_of_score(score, min_percent))),
            ).alias("floors"),
            transform(
                "scores",
                lambda score: _clamp_score(
                    floor(_percent_of_score(score, max_percent))
                ),
            ).alias("ceilings"),
        )
        negative_hits = grid.search(
            banded_anchors, same_label=False, count=num_negatives
        )
        positives = positive_hits.selectExpr(
            "anchor_id",
            "rank - 1L AS band",
            "row_id AS positive_id",
            "score AS positive_score",
        )
        return materialize(
            negative_hits.join(positives, ["anchor_id", "band"]).selectExpr(
                "anchor_id",
                "positive_id",
                "rank",
                "row_id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
        )


def _percent_of_score(score: Column, percent: int) -> Column:
    return score.cast("decimal(19,0)") * percent / 100


def _clamp_score(score: Column) -> Column:
    return least(greatest(score, lit(LOWEST)), lit(HIGHEST)).cast("long")


@dataclass(frozen=True)
class _Grid:
    """A search grid over materialized ``rows``, with one cell for each pair of anchor block and row block."""

    rows: DataFrame
    row_blocks: int
    anchor_blocks: int
    scale: int

    @classmethod
    def fitting(cls, rows: DataFrame, scale: int, block_numbers: int) -> "_Grid":
        """Build the grid with the fewest blocks that meet the target size and give at least one task per core."""
        num_rows, num_anchors, dim = rows.select(
            F.count("*"), count_if("is_anchor"), F.max(size("embedding"))
        ).first()
        rows_per_block = math.ceil(block_numbers / (dim or 1))
        anchor_blocks = max(math.ceil(num_anchors / rows_per_block), 1)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            rows,
            math.ceil(max(num_rows / rows_per_block, num_cores / anchor_blocks)),
            anchor_blocks,
            scale,
        )

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """Return the top ``count`` hits per anchor and score band, as `HIT_SCHEMA` rows with a ``rank``.

        Each anchor's ``floors`` and ``ceilings`` define its bands.
        """
        scale = self.scale

        def search_cell(cell_anchors: pa.Table, rows: pa.Table) -> pa.Table:
            return (
                _search_cell(cell_anchors, rows, scale, same_label, count)
                if len(cell_anchors) and len(rows)
                else HIT_SCHEMA.empty_table()
            )

        left = self._dealt(
            anchors, _assign_block(self.anchor_blocks), _explode_blocks(self.row_blocks)
        )
        right = self._dealt(
            self.rows.drop("is_anchor"),
            _explode_blocks(self.anchor_blocks),
            _assign_block(self.row_blocks),
        )
        hits = left.cogroup(right).applyInArrow(
            search_cell, from_arrow_schema(HIT_SCHEMA)
        )
        band_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "row_id"
        )
        return hits.withColumn("rank", row_number().over(band_window)).where(
            col("rank") <= count
        )

    def _dealt(
        self, rows: DataFrame, anchor_block: Column, row_block: Column
    ) -> GroupedData:
        with_blocks = rows.select(
            "*", anchor_block.alias("anchor_block"), row_block.alias("row_block")
        )
        cell = col("anchor_block").cast("long") * self.row_blocks + col("row_block")
        with_cell = with_blocks.select(*rows.columns, cell.alias("cell"))
        # Both sides of the cogroup derive from one table, so re-alias the columns to avoid ambiguous references.
        return group_round_robin(
            with_cell.toDF(*with_cell.columns),
            "cell",
            self.row_blocks * self.anchor_blocks,
        )


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks))


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_cell(
    anchors: pa.Table, rows: pa.Table, scale: int, same_label: bool, count: int
) -> pa.Table:
    # Sort so anchors with the same label share tiles, letting the label filter prune rows before bounds are computed.
    anchors, rows, labels = (
        anchors.sort_by("label"),
        rows.sort_by("id"),
        pc.unique(anchors["label"]),
    )
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["embedding"])).as_py()
            for table in (anchors, rows)
        ),
    )

    def summarise(table: pa.Table) -> SummarisedVectors:
        label_codes = (
            pc.index_in(table["label"], value_set=labels).fill_null(-1).to_numpy()
        )
        return SummarisedVectors(
            table["id"].to_numpy(),
            label_codes,
            np.floor(_to_padded_matrix(table["embedding"], 0.0, dim) * scale),
        )

    bands = ScoreBands(
        _to_padded_matrix(anchors["floors"], HIGHEST),
        _to_padded_matrix(anchors["ceilings"], LOWEST),
    )
    with np.errstate(over="ignore", invalid="ignore"):
        left, right = summarise(anchors), summarise(rows)
        anchor_idx, band_idx, row_idx, scores = top_k_per_band(
            left, bands, right, same_label, count
        ).T
    return pa.table(
        [left.ids[anchor_idx], band_idx, right.ids[row_idx], scores], schema=HIT_SCHEMA
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, fill_value: float, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, padded with ``fill_value``, which also determines the dtype."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width or lengths.max()), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
