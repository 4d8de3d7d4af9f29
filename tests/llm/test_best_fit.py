import math
import random
from collections import defaultdict
from itertools import chain, combinations, permutations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from merchlake.llm.best_fit import split_long_documents, pack_chunks
from merchlake.llm.bins import EXCHANGES, swap_search
from merchlake.llm.jobs import WORD_VOCABULARY, best_fit_plan, best_fit_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_reference,
    prose,
    read_rows,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.results import assert_same_rows


def split_pieces_reference(documents):
    for doc_id, text in documents:
        token_ids = encode_reference(text, WORD_VOCABULARY)
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            yield doc_id, piece_index, start, token_ids[start : start + 2048]


def validate_bin_fills(placements, capacity):
    fills = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert max(fills.values()) <= capacity
    return list(fills.values())


def count_best_fit_decreasing_bins(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return len(fills)


def assert_all_pieces_are_placed(placements, documents):
    expected = (
        (*piece_key, len(ids), crc32(np.array(ids, "<u4")))
        for *piece_key, ids in split_pieces_reference(documents)
    )
    assert_same_rows((row[:5] for row in placements), expected)


def test_packs_corpus_into_minimum_number_of_sequences(spark, small_lake):
    placements = best_fit_plan(spark, small_lake).collect()

    assert_all_pieces_are_placed(
        placements,
        [(row["doc_id"], row["text"]) for row in read_rows(small_lake, "documents")],
    )
    fills = validate_bin_fills(placements, 2048)
    assert len(fills) == math.ceil(sum(fills) / 2048)


def test_packs_edge_case_rows_without_losing_tokens(scattered):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "nor here"),
        (50, prose(60_000, 1)),
        (50, "same id"),
    ]
    documents += [(60, "one repeated row")] * 900 + [
        (70 + n, " the" * (2046 + n)) for n in range(3)
    ]
    input_df = with_conflicting_columns(table(scattered, documents))

    placements = best_fit_plan(scattered, {"documents": input_df}).collect()

    assert_all_pieces_are_placed(placements, documents)
    fills = validate_bin_fills(placements, 2048)
    assert len(fills) == math.ceil(sum(fills) / 2048)


def test_documents_round_trip_through_stored_sequences(spark, out):
    documents = [(n, prose(40 * n, n)) for n in range(40)] + [(None, None)]

    sequences = best_fit_sequences(
        spark, {"documents": table(spark, documents)}, out=out
    ).collect()

    actual = [
        (doc_id, unpack_token_ids(row.tokens)[start:stop])
        for row in sequences
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048]
        )
    ]
    assert_same_rows(
        actual,
        ((doc_id, ids) for doc_id, _, _, ids in split_pieces_reference(documents)),
    )


def test_spare_capacity_is_reused_across_pools(scattered):
    lengths = random.Random(0).choices(range(1, 60), k=600)
    input_df = table(
        scattered,
        ((length, "mine", "too") for length in lengths),
        "length int, row string, offset string",
    )

    packed_df = pack_chunks(input_df, 100, pool_pieces=30)

    assert packed_df.columns == ["length", "row", "offset", "sequence_id"]
    assert sorted(row.length for row in packed_df.collect()) == sorted(lengths)
    assert (
        len(validate_bin_fills(packed_df.collect(), 100))
        <= math.ceil(sum(lengths) / 100) + 1
    )


def test_packing_terminates_when_no_chunks_fit_together(spark):
    packed_df = pack_chunks(
        table(spark, [(60,)] * 100, "length long"), 100, pool_pieces=30
    )
    assert validate_bin_fills(packed_df.collect(), 100) == [60] * 100


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer):
    assert best_fit_plan(spark, {"documents": table(spark, [])}).collect() == []
    with pytest.raises(ValueError, match="cannot hold"):
        split_long_documents(table(spark, []), tokenizer, 0)
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_chunks(table(spark, [(11,)], "length long"), 10)


def test_swaps_eliminate_a_bin_when_single_moves_cannot():
    assert sorted(map(sorted, swap_search([[5, 4], [5, 3], [3]], 10))) == [
        [3, 3, 4],
        [5, 5],
    ]
    assert sorted(map(sum, swap_search([[10, 4, 4], [10, 7], [5]], 20))) == [20, 20]


def test_swap_search_beats_best_fit_decreasing_without_short_documents():
    lengths = random.Random(1).choices(range(400, 900), k=1000)
    assert len(
        swap_search([[length] for length in lengths], 2048)
    ) < 0.98 * count_best_fit_decreasing_bins(lengths, 2048)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(1, 13), min_size=1, max_size=3)
        | st.tuples(st.integers(1, 40)),
        max_size=25,
    )
)
def test_swap_search_reaches_local_optimum(bins):
    packed_bins = swap_search(bins, 40)

    assert sorted(chain(*packed_bins)) == sorted(chain(*bins))
    assert all(0 < sum(items) <= 40 for items in packed_bins)
    assert sum(sum(items) ** 2 for items in packed_bins) >= sum(
        sum(items) ** 2 for items in bins
    )
    for fuller_bin, emptier_bin in permutations(packed_bins, 2):
        for num_out, num_in in EXCHANGES if sum(fuller_bin) >= sum(emptier_bin) else ():
            deltas = (
                sum(b) - sum(a)
                for a in combinations(fuller_bin, num_out)
                for b in combinations(emptier_bin, num_in)
            )
            assert not any(0 < delta <= 40 - sum(fuller_bin) for delta in deltas)
