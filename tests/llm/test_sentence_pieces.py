"""Check that the transducers produce the same token IDs as the SentencePiece library."""

import random
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from merchlake.llm.jobs import PIECE_MODEL, piece_round_trip
from merchlake.llm.piece_model import PieceType, read_piece_model
from merchlake.llm.sentence_pieces import PieceCodec
from merchlake.llm.tokenizer import get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(get_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL))


def assert_matches_library(spark, codec, library, texts):
    encoded_df = with_conflicting_columns(table(spark, enumerate(texts))).withColumn(
        "ids", codec.encode("text")
    )
    actual = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(actual) == len(texts)
    for text, ids, decoded in actual:
        assert ids == library.encode(text or ""), repr(text)[:100]
        assert decoded == library.decode(ids or [library.eos_id()])


def test_edge_case_and_very_long_texts_match_library(scattered, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "▁mark ▁",
        prose(40_000, 1),
        "日本語の文章" * 5000,
        "=" * 3000,
        "a" * 300_001,
    ]
    texts.append("".join(random.Random(0).choices("ACGT", k=20_000)))
    assert_matches_library(
        scattered,
        codec,
        library,
        texts + [" " * num_spaces + "x" for num_spaces in range(40)],
    )


def test_random_piece_concatenations_match_bpe_segmentation(spark, codec, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    alpha_pieces = [piece for piece in pieces if piece.isascii() and piece.isalpha()]
    texts = [
        "".join(rng.choices(pool, k=40))
        for pool in (pieces, alpha_pieces, pieces[:300])
        for _ in range(300)
    ]
    assert_matches_library(spark, codec, library, [*texts, "\n".join(pieces)])


def test_every_document_round_trips(spark, small_lake, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_lake, "documents")}
    actual = piece_round_trip(spark, small_lake).collect()
    assert {row.doc_id: row.ids for row in actual} == dict(
        zip(texts, library.encode(list(texts.values())))
    )
    assert all(row.round_trips and row.n_pieces == len(row.ids) for row in actual)


def test_decodes_null_control_out_of_range_and_invalid_byte_ids(spark, codec, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids = [
        None,
        [],
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None, -5, 99_999],
        [word_id, invalid_byte_id],
    ]
    decoded_df = (
        table(spark, enumerate(ids), "n long, ids array<long>")
        .orderBy("n")
        .select(codec.decode("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "word�",
    ]


def test_handles_invalid_utf8_and_empty_input(spark, codec, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert invalid_df.select(codec.encode("text")).first()[0] == library.encode("a�b")
    assert table(spark, []).select(codec.decode(codec.encode("text"))).collect() == []


def field(field_number, payload):
    size = len(payload)
    header = [field_number << 3 | 2]
    while size >= 0x80:
        size, low_bits = divmod(size, 0x80)
        header.append(low_bits | 0x80)
    return bytes([*header, size]) + payload


def build_unigram_model(path, byte_fallback, extra_pieces=()):
    """Write a unigram model with random scores and SentencePiece's default normalizer, and return its path."""
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("abcfi", k=rng.randint(1, 4))) for _ in range(300)
    } | set("abcfi")
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
        *extra_pieces,
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    texts = [
        "▁",
        "é",
        "xy",
        *sorted(texts),
        *("▁" + text for text in sorted(texts)[::3]),
    ]
    pieces += [(text, -rng.uniform(1, 9), PieceType.NORMAL) for text in texts]
    entries = (
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    trainer_spec = field(2, b"\x98\x02" + bytes([byte_fallback]))
    vocabulary = b"".join(field(1, entry) for entry in entries)
    Path(path).write_bytes(
        vocabulary + normalizer.serialized_model_proto() + trainer_spec
    )
    return str(path)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_segmentation_matches_library_up_to_ties(
    spark, tmp_path, byte_fallback
):
    path = build_unigram_model(tmp_path / "unigram.model", byte_fallback)
    codec = PieceCodec(path)
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    alphabet = [*"aabbccfi  xy\t", "ﬁ", "ａ", "é", "㍿", "​", "ｶﾞ", "▁"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(500)),
    ]

    encoded_df = table(spark, enumerate(texts)).withColumn("ids", codec.encode("text"))
    for text, ids, decoded in encoded_df.select(
        "text", "ids", codec.decode("ids")
    ).collect():
        expected = library.encode(text or "")
        # Ignore order: permutations of the same pieces have equal scores, so rounding breaks the tie.
        assert sorted(ids) == sorted(expected), repr(text)
        assert decoded == library.decode(expected or [2]).lstrip(" ")


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        read_piece_model(
            build_unigram_model(
                tmp_path / "own.model", True, [("<mask>", 0, PieceType.USER_DEFINED)]
            )
        )
