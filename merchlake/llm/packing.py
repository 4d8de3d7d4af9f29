"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document is split into full-length chunks, plus one chunk per set bit of the remaining length: 2,400 tokens become
1024 + 1024 + 256 + 64 + 32. Each chunk is its own sequence, and sequences of equal length form a bucket from which
batches are sampled. No sequence crosses a document boundary or needs padding or an attention mask.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from merchlake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from merchlake.llm.columns import BatchFunction, apply_in_chunks, text_or_empty
from merchlake.llm.tokenizer import DocumentTokenizer
from merchlake.llm.word_cuts import TOKEN_DTYPE
from merchlake.operators.windows import with_global_windows, running_sum
from merchlake.sources.scratch import materialize

MAX_LENGTH = 1024

# Chunk sizes vary by a factor of 1,000, so give each task many small ranges of the sort order to limit skew.
SMALLEST_SLICE = 32

# Covers every length up to 2^31 and leaves monotonically_increasing_id enough bits for 33 million partitions.
BUCKET_BITS = 5

CHUNKS_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, tokens: binary>>"
)


def pack_documents(
    documents: DataFrame, tokenizer: DocumentTokenizer, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Convert documents to token sequences by applying `split_into_chunks` and then `bucket_chunks`."""
    return bucket_chunks(split_into_chunks(documents, tokenizer, max_length))


def split_into_chunks(
    documents: DataFrame, tokenizer: DocumentTokenizer, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize documents and return one row per chunk.

    The output has ``doc_id``, ``start`` (offset in the document), ``length``, ``doc_tokens`` and binary ``tokens``.
    Every token belongs to exactly one chunk, including for very long texts, duplicate rows and rows with a null id.
    Null or empty text yields one chunk containing the end token. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"the sequence length must be a power of two, not {max_length}"
        )

    def make_batch_function() -> BatchFunction:
        encode = tokenizer.start()
        return lambda texts: _decompose(encode(texts), max_length)

    chunks = apply_in_chunks(
        text_or_empty("text"), make_batch_function, CHUNKS_SCHEMA, tokenizer.chunk_bytes
    )
    return documents.select("doc_id", inline(chunks))


def _decompose(encoded: pa.Array, max_length: int) -> pa.Array:
    """Split each encoded document into power-of-two chunks, as zero-copy slices of the token buffer."""
    data, offsets = get_binary_buffers(encoded)
    doc_lengths = np.diff(offsets) // TOKEN_DTYPE.itemsize
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // sizes
    counts[:, 1:] &= 1
    chunk_lengths = np.repeat(np.tile(sizes, len(doc_lengths)), counts.ravel())
    chunks_per_doc = counts.sum(axis=1)
    chunk_offsets = lengths_to_offsets(chunk_lengths)
    chunks = to_struct_array(
        start=chunk_offsets[:-1]
        - np.repeat(lengths_to_offsets(doc_lengths)[:-1], chunks_per_doc),
        length=chunk_lengths,
        doc_tokens=np.repeat(doc_lengths, chunks_per_doc),
        tokens=to_binary_array(data.view(TOKEN_DTYPE), chunk_offsets),
    )
    return to_list_array(chunks, lengths_to_offsets(chunks_per_doc))


def bucket_without_shuffle(chunks: DataFrame) -> DataFrame:
    """Assign sequence ids like `bucket_chunks`, but without materializing or shuffling the data.

    Use this when the chunks are too expensive to shuffle. Ids are unique and ordered by bucket, longest first, because
    the bucket occupies the high bits. They are not contiguous and depend on the input partitioning.
    """
    bucket = (1 << BUCKET_BITS) - 1 - bit_count(col("length") - 1).cast("long")
    sequence_id = shiftleft(bucket, 63 - BUCKET_BITS) + monotonically_increasing_id()
    return chunks.withColumns(
        {"sequence_id": sequence_id, "offset": lit(0).cast("long")}
    )


def bucket_chunks(chunks: DataFrame, scratch: str | None = None) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, which is always 0.

    Ids are contiguous from 0, ordered by bucket (longest first), then by document and start offset. Ties are broken
    by a hash of the chunk's columns, so ids do not depend on the input partitioning. Empty input gives empty output.
    The result is backed by a table in ``scratch``.
    """
    sort_keys = {
        "_bucket": -col("length"),
        "_content": xxhash64(*chunks.columns),
        # Allows even identical chunks to be numbered in parallel across tasks.
        "_origin": spark_partition_id(),
    }
    numbered = with_global_windows(
        materialize(chunks.withColumns(sort_keys), scratch),
        ["_bucket", "doc_id", "start", "_content", "_origin"],
        {"sequence_id": running_sum(lit(1))},
        SMALLEST_SLICE,
    )
    position_columns = {
        "sequence_id": col("sequence_id") - 1,
        "offset": lit(0).cast("long"),
    }
    return numbered.withColumns(position_columns).drop(*sort_keys)
