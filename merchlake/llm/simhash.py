"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using an exact tiled comparison of fingerprints.

Distinct fingerprints are grouped into tiles by popcount. The Hamming distance between two fingerprints is at least
the difference of their popcounts, so only tile pairs whose popcounts differ by at most the radius are compared, using
XOR and popcount. There is no sampling or capping, so every match is found.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from merchlake.llm.arrays import get_binary_buffers, lengths_to_offsets, concat_ranges
from merchlake.llm.columns import apply_in_chunks, text_or_empty
from merchlake.llm.frames import join_lookup
from merchlake.llm.groups import UnionFind, propagate_component_min
from merchlake.operators.frames import union_by_name
from merchlake.operators.skew import find_hot_keys
from merchlake.sources.scratch import materialize, working_folder

SHINGLE_WORDS, RADIUS, SEED, BITS = 3, 3, 42, 64

TILE_ROWS = 4096
SHARD_ROWS = 65_536

# Sized so that a batch of XOR results fits in the CPU cache.
COMPARISONS_PER_BATCH = 1 << 16


def compute_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. ASCII letters are lowercased, words are
    split on ASCII whitespace, and shingles are weighted by frequency. Text shorter than ``shingle_words`` words forms
    a single shingle. The fingerprint is 0 if the text is null or has no words.
    """
    return apply_in_chunks(
        text_or_empty(text),
        lambda: partial(_compute_fingerprints, shingle_words),
        "long",
    )


def cluster_by_simhash(
    documents: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    scratch: str | None = None,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, so all texts without words share a
    cluster. ``component_id`` is the minimum id in the connected component. Rows with a null id are clustered normally,
    and a cluster containing only such rows has a null ``component_id``. Every shingle is used regardless of text
    length, and identical rows are treated like any other duplicates. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input gives empty output. The result is backed by tables in ``scratch``.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id",
            compute_simhash("text", shingle_words).alias("node"),
            spark_partition_id().alias("origin"),
        ),
        scratch,
    )
    components = _component_min_by_fingerprint(
        fingerprints, col("doc_id"), radius, scratch
    )
    clustered = find_hot_keys(fingerprints, "node", ["doc_id", "origin"]).join(
        fingerprints, components
    )
    return clustered.select(
        "doc_id", col("node").alias("fingerprint"), col("least").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    scratch: str | None = None,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, preserving all columns regardless of their names.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text and then by
    the other columns, so identical rows are deduplicated too. The result is backed by a table in ``scratch``.
    """
    sort_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text")
    ).alias("key")
    fingerprints = documents.select(
        sort_key, compute_simhash("text", shingle_words).alias("node")
    )
    canonical_keys = _component_min_by_fingerprint(
        fingerprints, col("key"), radius, scratch
    ).selectExpr("least AS key", "true AS stays")
    tiebreaker = to_json(col("row").dropFields("text"))
    # A single groupBy deduplicates rows and matches them to the canonical keys, so the text is shuffled only once.
    return (
        union_by_name(
            [documents.select(sort_key, struct("*").alias("row")), canonical_keys]
        )
        .groupBy("key")
        .agg(min_by("row", tiebreaker).alias("row"), bool_or("stays").alias("stays"))
        .filter("stays")
        .select("row.*")
    )


def find_hamming_edges(
    nodes: DataFrame,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    shard_rows: int = SHARD_ROWS,
    scratch: str | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct ``node`` values within Hamming distance ``radius``.

    The edges give the same connected components as the full set of matching pairs. Each tile pair emits only a
    spanning forest of its matches, so its output is linear in the size of a near-duplicate cluster. ``tile_rows`` and
    ``shard_rows`` tune performance and never affect the components. The tiles are materialized in ``scratch``.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must lie between 0 and {BITS - 1}, not {radius}")
    # The "rack" column buckets fingerprints by shard and popcount. Ids from different shards differ by more than radius.
    bucket_id = col("shard") * 2 * BITS + bit_count("node")
    bucketed = nodes.select(
        "node",
        explode(_assign_shards(nodes.count(), radius, shard_rows)).alias("shard"),
    )
    bucketed = bucketed.select("node", bucket_id.alias("rack"))
    tile_counts = materialize(
        bucketed.groupBy("rack").agg(ceil(count("*") / tile_rows).alias("tiles")),
        scratch,
    )
    tiles = materialize(
        join_lookup(bucketed, tile_counts, "rack", ["node"])
        .groupBy("rack", pmod(xxhash64("node"), "tiles").alias("tile"))
        .agg(collect_list("node").alias("right")),
        scratch,
    )

    candidate_buckets = explode(sequence("rack", col("rack") + radius))
    left_tile_key = struct("rack", "tile").alias("home")
    probes = tiles.select(
        left_tile_key, col("right").alias("left"), candidate_buckets.alias("rack")
    )
    tile_pairs = (
        join_lookup(probes, tile_counts, "rack", ["home"])
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("home") <= struct("rack", "tile"))
        .join(tiles.hint("shuffle_hash"), ["rack", "tile"])
    )
    return tile_pairs.select("left", "right").mapInArrow(
        partial(_compare_tiles, radius), "a long, b long"
    )


def build_shard_masks(
    num_fingerprints: int, radius: int = RADIUS, shard_rows: int = SHARD_ROWS
) -> list[int]:
    """Build bitmasks such that any two fingerprints within ``radius`` are equal under at least one mask.

    If the bits are split into radius + k blocks, such a pair matches on at least k of them (Manku et al., WWW 2007).
    A larger k gives more masks, but each is wider and can distinguish more shards. k is chosen to minimise the number
    of comparisons for ``num_fingerprints``. For a small corpus k is 0, which gives one empty mask and a single shard.
    """

    def estimate_comparisons(k: int) -> float:
        mask_width = BITS * k / max(radius + k, 1)
        return math.comb(radius + k, k) * max(
            shard_rows, num_fingerprints / 2**mask_width
        )

    k = min(range(BITS - radius + 1), key=estimate_comparisons)
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, radius + k))
        for block in range(radius + k)
    ]
    return [sum(subset) for subset in combinations(block_masks, k)]


def _component_min_by_fingerprint(
    df: DataFrame, value: Column, radius: int, scratch: str | None
) -> DataFrame:
    with working_folder(df.sparkSession) as work_dir:
        nodes = materialize(
            df.groupBy("node").agg(F.min(value).alias("least")), work_dir
        )
        return propagate_component_min(
            nodes, find_hamming_edges(nodes, radius, scratch=work_dir), scratch
        )


def _assign_shards(num_fingerprints: int, radius: int, shard_rows: int) -> Column:
    """Return a fingerprint's shard ids, one per mask. Sharding keeps the tile pair count proportional to corpus size."""
    num_shards = max(math.ceil(num_fingerprints / shard_rows), 1)
    masks = (
        np.array(build_shard_masks(num_fingerprints, radius, shard_rows), np.uint64)
        .view(np.int64)
        .tolist()
    )
    hashes = (xxhash64(col("node").bitwiseAND(mask)) for mask in masks)
    return array(
        *(
            i * num_shards + pmod(hashed, lit(num_shards))
            for i, hashed in enumerate(hashes)
        )
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            forest = UnionFind(len(left) + len(right))
            step = max(1, COMPARISONS_PER_BATCH // len(right))
            for start in range(0, len(left), step):
                matches = np.flatnonzero(
                    np.bitwise_count(left[start : start + step, None] ^ right) <= radius
                )
                if len(matches):
                    forest.link(
                        start + matches // len(right), len(left) + matches % len(right)
                    )
            nodes = np.concatenate([left, right]).view(np.int64)
            a, b = (nodes[endpoints] for endpoints in forest.edges())
            yield pa.record_batch({"a": a[a != b], "b": b[a != b]})


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    has_words = counts > 0
    starts = lengths_to_offsets(counts)[:-1][has_words]
    thresholds = counts[has_words] // 2
    majority_bits = np.zeros(len(starts), np.uint64)
    # Count two bit positions per pass, one in each 32-bit half of the sum.
    for bit in range(32):
        bit_counts = np.add.reduceat((hashes >> bit) & (1 << 32 | 1), starts)
        majority_bits |= ((bit_counts & 0xFFFFFFFF) > thresholds).astype(
            np.uint64
        ) << bit
        majority_bits |= ((bit_counts >> 32) > thresholds).astype(np.uint64) << (
            bit + 32
        )
    fingerprints = np.zeros(len(texts), np.int64)
    fingerprints[has_words] = majority_bits.view(np.int64)
    return pa.array(fingerprints)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the number of shingles per text."""
    data, offsets = get_binary_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_word_end = is_space & ~np.append(True, is_space[:-1])
    word_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)

    # Normalise to exactly one space after each word so that every shingle is a contiguous slice.
    normalised = np.where(is_space, np.uint8(0x20), data)[~is_space | is_word_end]
    word_starts = np.append(0, np.flatnonzero(normalised == 0x20) + 1)
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(word_offsets[:-1], counts)
    spans = map(
        slice,
        memoryview(word_starts[first_words]),
        memoryview(word_starts[first_words + np.repeat(widths, counts)] - 1),
    )
    shingles = map(normalised.tobytes().__getitem__, spans)
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(first_words)
        ),
        counts,
    )
