"""Sort-based exact deduplication on the full text.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes equal texts adjacent, and
each text is compared in full with its neighbour. A large duplicate group spans several partitions. Only the first and
last run of a partition can continue in another, so these boundary runs are compared in full and merged afterwards.
"""

from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    size,
    spark_partition_id,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from merchlake.llm.arrays import get_binary_buffers, iter_row_slices
from merchlake.llm.columns import CHUNK_SIZE
from merchlake.sources.scratch import materialize

RANGE_KEY_BYTES = 48

# ``content`` and ``end`` (the boundary id) are set only for the first and last run of a partition.
RUN_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "digest": pa.binary(),
        "content": pa.binary(),
        "end": pa.int64(),
    }
)
RUNS_PER_BATCH = 4096


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    # Most runs are already a single space and need no replacement.
    return regexp_replace(coalesce(text, lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    documents_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows with identical text after `normalise_whitespace` form a group, including null and empty texts. Exactly one
    row per group is kept, even if whole rows are duplicated: one with the smallest id, with nulls ordered last. Texts
    are compared in full regardless of length. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    gives empty output. The result is backed by a table in ``scratch_dir``.
    """
    runs_df = materialize(
        sort_by_content(documents_df).mapInArrow(
            _group_equal_runs, from_arrow_schema(RUN_SCHEMA)
        ),
        scratch_dir,
    )
    runs_df = runs_df.withColumns(
        {"least": col("doc_ids")[0], "size": size("doc_ids").cast("long")}
    )

    content_window = Window.partitionBy("content")
    group_stats = struct(
        *(F.min(name).over(content_window).alias(name) for name in ("least", "end"))
    )
    # At most two small rows per partition, so the broadcast size depends on partition count rather than data volume.
    boundary_stats_df = runs_df.where(col("end").isNotNull()).select(
        "end",
        group_stats.withField("size", F.sum("size").over(content_window)).alias(
            "whole"
        ),
    )
    return (
        runs_df.join(broadcast(boundary_stats_df), "end", "left")
        .select("*", posexplode("doc_ids").alias("place", "doc_id"))
        .select(
            "doc_id",
            coalesce("whole.least", "least").alias("keep_id"),
            coalesce("whole.size", "size").alias("group_size"),
            ((col("place") == 0) & col("whole.end").eqNullSafe(col("end"))).alias(
                "kept"
            ),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def sort_by_content(documents_df: DataFrame) -> DataFrame:
    """Range-partition and sort the normalised bytes so that equal texts are adjacent and ordered by id.

    Partition keys must stay small because the boundary sample is collected on the driver. Texts are therefore ordered
    by prefix, with the digest as a tiebreaker. The key also includes the id and the input partition, so a large
    duplicate group can span as many partitions as needed.
    """
    normalised_df = documents_df.select(
        col("doc_id").cast("long"),
        normalise_whitespace("text").cast("binary").alias("content"),
    )
    keyed_df = normalised_df.withColumns(
        {
            "head": substring("content", 1, RANGE_KEY_BYTES),
            "digest": unhex(sha2("content", 256)),
            "origin": spark_partition_id(),
        }
    )
    return (
        keyed_df.repartitionByRange(
            "head", "digest", asc_nulls_last("doc_id"), "origin"
        )
        .sortWithinPartitions("head", "digest", "content", asc_nulls_last("doc_id"))
        .select("content", "digest", "doc_id")
    )


def _group_equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive rows with identical content. A run never extends beyond its partition."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(get_binary_buffers(batch["content"])[1], CHUNK_SIZE)
    )
    rows = chain.from_iterable(zip(*chunk.to_pydict().values()) for chunk in chunks)
    runs = (
        (*key, [doc_id for *_, doc_id in group])
        for key, group in groupby(rows, itemgetter(0, 1))
    )
    first_boundary_id = 2 * TaskContext.get().partitionId()

    def mark_boundary_runs() -> Iterator[dict]:
        for index, ((content, digest, doc_ids), next_run) in enumerate(
            pairwise(chain(runs, [None]))
        ):
            run = {"doc_ids": doc_ids, "digest": digest}
            if index == 0 or next_run is None:
                run |= {"content": content, "end": first_boundary_id + (index > 0)}
            yield run

    marked_runs = mark_boundary_runs()
    while batch := list(islice(marked_runs, RUNS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, RUN_SCHEMA)
