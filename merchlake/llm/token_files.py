"""Store a tokenised corpus as flat files that a training job can memory-map.

A token folder contains shards in ascending ``doc_id`` order. Each shard is three files of little-endian integers:

- ``<shard>.tokens``: unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``<shard>.offsets``: the unsigned 64-bit start offset of each document in the shard, plus the final end offset;
- ``<shard>.ids``: signed 64-bit document ids. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists each shard with its ``base``, the total token count of all preceding shards. It
is written last and commits the shards to the corpus. Every task attempt writes to a unique file name, so output from
failed or speculative attempts is never read.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from merchlake.llm.arrays import to_binary_array, get_binary_buffers, iter_row_slices
from merchlake.llm.columns import CHUNK_SIZE, text_or_empty
from merchlake.llm.tokenizer import DocumentTokenizer
from merchlake.llm.word_cuts import TOKEN_DTYPE
from merchlake.sources import files

OFFSET, DOC_ID = np.dtype("<u8"), np.dtype("<i8")

SHARD_SCHEMA = "position long, shard string, token_type string, documents long, identified long, n_tokens long"

DOCUMENTS_PER_READ = 65_536


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: DocumentTokenizer
) -> None:
    """Tokenise the ``text`` column and write it to a new token folder, which must be accessible to all executors.

    Rows are not deduplicated, and null or empty texts encode to just the end id. Rows are sorted by ``doc_id``, nulls
    last, with ties broken by a hash of the text. Other columns are ignored. Empty input produces an empty manifest.
    Texts are never truncated or split across shards. The write fails if the folder already contains a manifest.
    """
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    shards = (
        documents.select(
            col("doc_id").cast("long"),
            text_or_empty("text").alias("text"),
            spark_partition_id().alias("origin"),
        )
        # Include the source partition id in the key so that duplicate rows can spread across range partitions.
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_shard, _resolve_uri(documents.sparkSession, folder), tokenizer
            ),
            SHARD_SCHEMA,
        )
    )
    # There is only one row per task, so the running total can safely use a single partition.
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("token_type").orderBy("position")
    )
    shards.withColumn("base", cumulative_tokens - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``tokens``.

    ``tokens`` is a binary column of little-endian unsigned 32-bit ids, regardless of the stored width.
    """
    shards = spark.read.schema(f"{SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return shards.repartition(num_partitions).mapInArrow(
        partial(_read_shards, _resolve_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, tokens binary",
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that executors and Spark resolve the same file system."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_shard(
    uri: str, tokenizer: DocumentTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard = f"shard-{partition_id:06}-{uuid4().hex}"
    token_type = "<u2" if tokenizer.id_count <= 1 << 16 else "<u4"
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    encode = tokenizer.start()
    counts = {"documents": 0, "identified": 0, "n_tokens": 0}

    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{folder}/{shard}.{extension}")
            )
            for extension in ("tokens", "offsets", "ids")
        )
        offset_file.write(np.zeros(1, OFFSET))
        for batch in chain([first_batch], batches):
            doc_ids = batch["doc_id"].drop_null().to_numpy().astype(DOC_ID)
            id_file.write(doc_ids)
            counts["documents"] += len(batch)
            counts["identified"] += len(doc_ids)
            for rows in iter_row_slices(
                get_binary_buffers(batch["text"])[1], tokenizer.chunk_bytes
            ):
                data, offsets = get_binary_buffers(encode(batch["text"][rows]))
                token_file.write(data.view(TOKEN_DTYPE).astype(token_type))
                offset_file.write(
                    (counts["n_tokens"] + offsets[1:] // TOKEN_DTYPE.itemsize).astype(
                        OFFSET
                    )
                )
                counts["n_tokens"] += len(data) // TOKEN_DTYPE.itemsize
    yield pa.RecordBatch.from_pylist(
        [{"position": partition_id, "shard": shard, "token_type": token_type, **counts}]
    )


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{shard['shard']}"
        for start in range(0, shard["documents"], DOCUMENTS_PER_READ):
            stop = min(start + DOCUMENTS_PER_READ, shard["documents"])
            offsets = _read_array_range(
                file_system, f"{path}.offsets", OFFSET, start, stop + 1
            ).astype(np.int64)
            non_null_ids = _read_array_range(
                file_system,
                f"{path}.ids",
                DOC_ID,
                start,
                min(stop, shard["identified"]),
            )
            doc_ids = pa.concat_arrays(
                [
                    pa.array(non_null_ids),
                    pa.nulls(stop - start - len(non_null_ids), pa.int64()),
                ]
            )
            for rows in iter_row_slices(offsets, CHUNK_SIZE):
                bounds = offsets[rows.start : rows.stop + 1]
                tokens = _read_array_range(
                    file_system,
                    f"{path}.tokens",
                    np.dtype(shard["token_type"]),
                    bounds[0],
                    bounds[-1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "tokens": to_binary_array(
                            tokens.astype(TOKEN_DTYPE), bounds - bounds[0]
                        ).cast(pa.binary()),
                    }
                )


def _read_array_range(
    file_system: FileSystem, path: str, dtype: np.dtype, start: int, stop: int
) -> np.ndarray:
    """Read elements ``[start, stop)`` of a flat file, using a memory map if it is local and a range read otherwise."""
    if stop <= start:
        return np.empty(0, dtype)
    count = int(stop - start)
    byte_offset = int(start) * dtype.itemsize
    if isinstance(file_system, LocalFileSystem):
        return np.memmap(path, dtype, "r", byte_offset, count)
    with file_system.open_input_file(path) as file:
        return np.frombuffer(file.read_at(count * dtype.itemsize, byte_offset), dtype)
