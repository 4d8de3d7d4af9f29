from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from merchlake.llm import token_files
from merchlake.llm.jobs import TOKEN_VOCABULARY, token_file_index
from merchlake.llm.token_files import read_token_files, write_token_files
from merchlake.llm.tokenizer import DocumentTokenizer, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_reference,
    prose,
    read_rows,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, rows, read_stored_rows


def test_token_files_can_be_memory_mapped_without_spark(scattered, small_lake, out):
    documents = sorted(
        (row["doc_id"], encode_reference(row["text"]))
        for row in read_rows(small_lake, "documents")
    )
    starts = list(accumulate((len(ids) for _, ids in documents), initial=0))

    index_df = token_file_index(scattered, small_lake, out=out)

    assert rows(index_df) == [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(documents, starts)
    ]
    shards = sorted(
        read_stored_rows(out, "tokens/manifest"), key=lambda shard: shard["position"]
    )
    actual = []
    assert len(shards) > 1
    for shard in shards:
        assert shard["base"] == starts[len(actual)]
        tokens, offsets, doc_ids = (
            np.memmap(f"{out}/tokens/{shard['shard']}.{extension}", dtype, "r")
            for extension, dtype in (
                ("tokens", "<u2"),
                ("offsets", "<u8"),
                ("ids", "<i8"),
            )
        )
        actual += [
            (doc_id, tokens[start:stop].tolist())
            for doc_id, start, stop in zip(doc_ids, offsets, offsets[1:])
        ]
    assert actual == documents


def test_edge_case_rows_round_trip_in_doc_id_order(
    scattered, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_READ", 3)
    documents = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (2**62, prose(200_000, 1)),
        (4, "same id"),
        *[(9, "repeated")] * 20,
    ]
    documents += [(None, text) for text in EDGE_CASE_TEXTS]
    output_dir = str(tmp_path / "a folder 100%")

    write_token_files(
        with_conflicting_columns(table(scattered, reversed(documents))),
        output_dir,
        tokenizer,
    )

    actual = read_token_files(scattered, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in documents), key=lambda x: (x is None, x)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = ((doc_id, encode_reference(text)) for doc_id, text in documents)
    assert_same_rows(
        ((row.doc_id, unpack_token_ids(row.tokens)) for row in actual), expected
    )


def test_large_token_ids_are_stored_in_32_bits(spark, out):
    write_token_files(
        table(spark, [(1, "word")]),
        out,
        DocumentTokenizer(get_vocabulary_path(TOKEN_VOCABULARY), 70_000),
    )
    assert unpack_token_ids(read_token_files(spark, out).first().tokens) == [
        encode_reference("word")[0],
        70_000,
    ]


def test_ignores_orphaned_files_and_rejects_overwriting_committed_output(
    spark, tokenizer, out
):
    Path(out).mkdir()
    Path(out, "shard-000000-lost.tokens").write_bytes(b"\x01")
    write_token_files(table(spark, [(1, "word")]), out, tokenizer)

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, [(2, "other")]), out, tokenizer)
    assert rows(read_token_files(spark, out), "doc_id", "start", "n_tokens") == [
        (1, 0, 2)
    ]


def test_handles_empty_input(spark):
    assert token_file_index(spark, {"documents": table(spark, [])}).collect() == []
