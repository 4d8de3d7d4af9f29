from zlib import crc32

import numpy as np
import pytest

from merchlake.llm.jobs import packed_sequences
from merchlake.llm.packing import (
    bucket_without_shuffle,
    split_into_chunks,
    pack_documents,
)
from tests.executions import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_reference,
    prose,
    read_rows,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, explain_plan, rows


def split_pieces_greedily(documents, max_length):
    for doc_id, text in documents:
        ids, start = encode_reference(text), 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), ids[start : start + length]
            start += length


@pytest.mark.parametrize(
    ("tokens", "lengths"),
    [
        (2400, [1024, 1024, 256, 64, 32]),
        (2048, [1024, 1024]),
        (1023, [512 >> n for n in range(10)]),
        (1, [1]),
    ],
)
def test_chunk_lengths_follow_binary_decomposition_of_token_count(
    spark, tokenizer, tokens, lengths
):
    chunks_df = split_into_chunks(table(spark, [(1, " the" * (tokens - 1))]), tokenizer)
    assert [length for _, length in rows(chunks_df, "start", "length")] == lengths
    assert get_physical_plan(chunks_df).count("EvalPython") == 1


def test_corpus_sequence_ids_are_ordered_by_length_bucket(spark, small_lake):
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(small_lake, "documents")
    ]
    chunks = sorted(
        split_pieces_greedily(documents, 1024),
        key=lambda chunk: (-chunk[2], *chunk[:2]),
    )
    expected = (
        (doc_id, start, length, crc32(np.array(ids, "<u4")), doc_tokens, sequence_id, 0)
        for sequence_id, (doc_id, start, length, doc_tokens, ids) in enumerate(chunks)
    )
    assert_same_rows(packed_sequences(spark, small_lake).collect(), expected)


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(
    scattered, tokenizer
):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "nor here"),
        (50, prose(60_000, 1)),
        (50, "same id"),
    ]
    documents += [(60, "one repeated row")] * 900
    input_df = with_conflicting_columns(table(scattered, documents))

    actual, repartitioned = (
        pack_documents(df, tokenizer, 64).collect()
        for df in (input_df, input_df.repartition(3))
    )

    chunks = (
        (
            row.doc_id,
            row.start,
            row.length,
            row.doc_tokens,
            unpack_token_ids(row.tokens),
        )
        for row in actual
    )
    assert_same_rows(chunks, split_pieces_greedily(documents, 64))
    assert sorted((row.sequence_id, row.offset) for row in actual) == [
        (i, 0) for i in range(len(actual))
    ]
    assert_same_rows(repartitioned, actual)


def test_bucketing_assigns_unique_sequence_ids_without_shuffle(spark, tokenizer):
    documents = [(n % 50, prose(n, n)) for n in range(200)]
    bucketed_df = bucket_without_shuffle(
        split_into_chunks(table(spark, documents), tokenizer, 64)
    )

    sequence_ids, lengths = zip(*rows(bucketed_df, "sequence_id", "length"))

    assert len(set(sequence_ids)) == len(sequence_ids) and sequence_ids[0] >= 0
    assert list(lengths) == sorted(
        (chunk[2] for chunk in split_pieces_greedily(documents, 64)), reverse=True
    )
    assert "Exchange" not in explain_plan(bucketed_df)


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark, tokenizer):
    assert pack_documents(table(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        split_into_chunks(table(spark, []), tokenizer, 1000)
