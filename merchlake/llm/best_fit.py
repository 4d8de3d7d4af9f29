"""Best-fit packing (Ding et al., ICML 2024): use few training sequences without splitting documents that fit in one.

Each chunk starts in its own sequence, and a swap-based local search does all the packing (see `merchlake.llm.bins`).
Underfull sequences are hash-partitioned into bounded-size pools, which are searched in parallel. Sequences that remain
underfull are then repartitioned into fewer pools, so free capacity in one pool can be used by another. The search
uses only chunk lengths; tokens stay in a materialized table until the packing plan is complete.
"""

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from merchlake.functions.numbers import total
from merchlake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from merchlake.llm.bins import swap_search
from merchlake.llm.columns import BatchFunction, apply_in_chunks, text_or_empty
from merchlake.llm.frames import group_round_robin
from merchlake.llm.tokenizer import DocumentTokenizer
from merchlake.llm.word_cuts import TOKEN_DTYPE
from merchlake.operators.frames import union_by_name
from merchlake.sources.scratch import materialize, working_folder

SEQUENCE_LENGTH = 2048

# Approximate number of chunks that a task searches at a time.
CHUNKS_PER_POOL = 40_000

# Another round justifies its shuffle only if the last one eliminated at least this fraction of the sequences searched.
MIN_ROUND_GAIN = 1e-4

CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, tokens: binary>>"
PLACEMENT_SCHEMA = "row long, length long, sequence_id long, offset long, fill long"


def split_long_documents(
    documents_df: DataFrame,
    tokenizer: DocumentTokenizer,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, 0-based ``piece``, ``start`` in the document, ``length`` and binary ``tokens``.

    A document that fits yields one chunk. Any longer one is split into chunks of ``max_length`` plus a remainder.
    Every token of every row belongs to exactly one chunk, including for duplicate rows and rows with a null id. A null
    or empty text encodes to just the EOS token. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    produces empty output.
    """
    if max_length < 1:
        raise ValueError(f"a sequence cannot hold {max_length} tokens")

    def make_batch_fn() -> BatchFunction:
        encode = tokenizer.start()
        return lambda texts: _split_encoded(encode(texts), max_length)

    return documents_df.select(
        "doc_id",
        inline(
            apply_in_chunks(
                text_or_empty("text"),
                make_batch_fn,
                CHUNKS_SCHEMA,
                tokenizer.chunk_bytes,
            )
        ),
    )


def pack_chunks(
    chunks_df: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    pool_pieces: int = CHUNKS_PER_POOL,
    scratch: str | None = None,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, which is filled from 0 without gaps.

    Each ``length`` must be between 1 and ``max_length``. Input columns are preserved, except that any existing
    ``sequence_id`` or ``offset`` is overwritten. Duplicate chunks are each placed. Sequence ids are unique but not
    consecutive, and the grouping of chunks depends on the input partitioning. The result reads tables in ``scratch``.
    """
    # Materialize the chunks to make their row ids stable, so a retried task packs the same rows in the same way.
    indexed_df = chunks_df.select(
        monotonically_increasing_id().alias("row"), struct("*").alias("piece")
    )
    materialized_df = materialize(indexed_df, scratch)
    lengths_df = materialized_df.selectExpr(
        "row", "CAST(piece.length AS long) AS length"
    )
    initial_df = lengths_df.selectExpr(
        "*", "row AS sequence_id", "0L AS offset", "length AS fill"
    )
    if not initial_df.filter(
        ~col("length").between(1, max_length).eqNullSafe(True)
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {max_length}")
    with working_folder(chunks_df.sparkSession) as search_dir:
        placements_df = _run_local_search(
            initial_df, max_length, pool_pieces, search_dir
        ).select("row", "sequence_id", "offset")
        placements_df = materialize(placements_df, scratch)
    placed_chunk = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized_df.join(placements_df, "row")
        .select(placed_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "tokens"))
    ).alias("pieces")

    def append_tokens(acc: Column, chunk: Column) -> Column:
        return concat(acc, chunk["tokens"])

    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces", lit(b""), append_tokens).alias("tokens"),
        )
    )


def _split_encoded(encoded: pa.Array, max_length: int) -> pa.Array:
    """Split each encoded document into chunks, which are zero-copy slices of the token buffer."""
    data, offsets = get_binary_buffers(encoded)
    token_counts = np.diff(offsets) // TOKEN_DTYPE.itemsize
    chunk_counts = -(-token_counts // max_length)
    chunk_indices = concat_ranges(np.zeros_like(token_counts), chunk_counts)
    lengths = np.minimum(
        np.repeat(token_counts, chunk_counts) - chunk_indices * max_length, max_length
    )
    tokens = to_binary_array(data.view(TOKEN_DTYPE), lengths_to_offsets(lengths))
    chunks = to_struct_array(
        piece=chunk_indices.astype(np.int32),
        start=chunk_indices * max_length,
        length=lengths,
        tokens=tokens,
    )
    return to_list_array(chunks, lengths_to_offsets(chunk_counts))


def _run_local_search(
    placements_df: DataFrame, capacity: int, pool_pieces: int, scratch: str
) -> DataFrame:
    """Run and materialize search rounds until one pool has covered all underfull sequences or the gain is negligible."""

    def search_pool(pool: pa.Table) -> pa.Table:
        return _repack_pool(pool, capacity)

    full_dfs = []
    num_pools = None
    num_searched = math.inf
    is_first = col("offset") == 0
    is_underfull = col("fill") < capacity
    count_exprs = [
        count_if(condition)
        for condition in (is_first, is_first & is_underfull, is_underfull)
    ]
    free_capacity_expr = total(capacity - col("fill"), is_first)
    while num_pools != 1:
        num_sequences, num_open_sequences, num_open_chunks, free_capacity = (
            placements_df.select(*count_exprs, free_capacity_expr).first()
        )
        if (
            free_capacity < capacity
            or num_sequences > (1 - MIN_ROUND_GAIN) * num_searched
        ):
            break
        full_dfs.append(placements_df.filter(~is_underfull))
        num_pools = math.ceil(num_open_chunks / pool_pieces)
        num_searched = num_open_sequences
        pool_id = pmod(xxhash64("sequence_id", lit(len(full_dfs))), lit(num_pools))
        grouped_pools = group_round_robin(
            placements_df.filter(is_underfull).withColumn("pool", pool_id),
            "pool",
            num_pools,
        )
        placements_df = materialize(
            grouped_pools.applyInArrow(search_pool, PLACEMENT_SCHEMA), scratch
        )
    return union_by_name([*full_dfs, placements_df])


def _repack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Repack a pool's chunks and return `PLACEMENT_SCHEMA` rows. A sequence's id is the row id of its first chunk."""
    pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    row_ids, lengths, offsets = (
        pool[name].to_numpy() for name in ("row", "length", "offset")
    )
    bins = []
    for length, offset in zip(lengths.tolist(), offsets.tolist()):
        if offset == 0:
            bins.append([])
        bins[-1].append(length)

    bins = swap_search(bins, capacity)

    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_sizes = np.fromiter(map(len, bins), np.int64)
    slot_row_ids = np.empty_like(row_ids)
    token_offsets = lengths_to_offsets(slot_lengths)
    bin_offsets = lengths_to_offsets(bin_sizes)
    slot_row_ids[np.argsort(slot_lengths, kind="stable")] = row_ids[
        np.argsort(lengths, kind="stable")
    ]
    return pa.table(
        {
            "row": slot_row_ids,
            "length": slot_lengths,
            "sequence_id": np.repeat(slot_row_ids[bin_offsets[:-1]], bin_sizes),
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[bin_offsets[:-1]], bin_sizes),
            "fill": np.repeat(np.diff(token_offsets[bin_offsets]), bin_sizes),
        }
    )
