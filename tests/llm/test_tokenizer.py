"""Word-by-word encoding must match the tokenizers library's output for the full text."""

import pickle
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from merchlake.llm.arrays import get_binary_buffers
from merchlake.llm.tokenizer import DocumentTokenizer, get_vocabulary_path
from merchlake.llm.word_cuts import ByteLevelSplitter
from merchlake.llm.word_memo import WordCache
from tests.llm.corpora import EDGE_CASE_TEXTS, encode_reference, table, unpack_token_ids

TEXT_FRAGMENTS = [
    *"ab1.' \n\t\r\x0b\x1c\x85\xa0é€ᚠ日   　",
    "'s",
    "'ll",
    "\n\n",
    "  ",
    " the",
]
TEXT_FRAGMENTS += [
    *"AJIΣ,~<|\u030c\u0307",
    " The",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module", params=VOCABULARIES)
def encoder(request):
    return (
        request.param,
        DocumentTokenizer(get_vocabulary_path(request.param), end_id=0).start(),
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_arbitrary_batches_match_reference(encoder, texts):
    vocabulary, encode = encoder
    actual = [
        unpack_token_ids(tokens) for tokens in encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [encode_reference(text, vocabulary) for text in texts]


def test_all_fragment_triples_match_reference(encoder):
    vocabulary, encode = encoder
    texts = [
        "".join(
            first + second + third
            for second, third in product(TEXT_FRAGMENTS, repeat=2)
        )
        for first in TEXT_FRAGMENTS
    ]
    for text, tokens in zip(texts, encode(pa.array(texts)).to_pylist()):
        assert unpack_token_ids(tokens) == encode_reference(text, vocabulary)


def test_encoding_special_tokens_as_text_is_opt_in():
    def encode(**options):
        tokenizer = DocumentTokenizer(
            get_vocabulary_path("byte_bpe_50k.json"), end_id=0, **options
        )
        return unpack_token_ids(
            tokenizer.start()(pa.array(["a <|endoftext|> b"]))[0].as_py()
        )

    assert encode() == [64, 220, 50256, 275, 0]
    assert encode(specials_as_text=True) == [
        64,
        1279,
        91,
        437,
        1659,
        5239,
        91,
        29,
        275,
        0,
    ]


def test_vocabulary_is_loaded_once_per_worker(monkeypatch):
    pickled_tokenizers = {
        name: pickle.dumps(DocumentTokenizer(get_vocabulary_path(name), end_id=0))
        for name in VOCABULARIES
    }
    tokenizer_spy = Mock(wraps=Tokenizer)
    monkeypatch.setattr("merchlake.llm.tokenizer.Tokenizer", tokenizer_spy)

    for task_id, vocabulary in enumerate(VOCABULARIES * 3):
        encode = pickle.loads(pickled_tokenizers[vocabulary]).start()
        text = f"The text of task {task_id}."
        assert unpack_token_ids(
            encode(pa.array([text]))[0].as_py()
        ) == encode_reference(text, vocabulary)
    assert tokenizer_spy.from_str.call_count <= len(VOCABULARIES)


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_tokens_column_matches_reference_on_edge_cases(spark, vocabulary):
    tokens = DocumentTokenizer(get_vocabulary_path(vocabulary), end_id=0).tokens("text")
    for text, actual in (
        table(spark, enumerate(EDGE_CASE_TEXTS)).select("text", tokens).collect()
    ):
        assert unpack_token_ids(actual) == encode_reference(text, vocabulary)


def test_word_is_not_reencoded_before_period_or_comma():
    encode_words = Mock(side_effect=lambda words: words)
    data, offsets = get_binary_buffers(pa.array([" so so, so."]))
    data, is_word_start = ByteLevelSplitter({"a": 0}).cut(data, offsets)

    assert WordCache(encode_words).encode(data, offsets, is_word_start).to_pylist() == [
        b" so so, so."
    ]
    assert encode_words.call_args.args[0].to_pylist() == [b" so", b",", b"."]


def test_full_cache_stops_growing_and_still_encodes_correctly():
    cache_misses = []

    def encode_uppercase(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.large_binary())

    cache = WordCache(encode_uppercase, capacity=60)
    for text in (" a b a", " b c d", " a c"):
        data, offsets = get_binary_buffers(pa.array([text]))
        assert cache.encode(data, offsets, np.equal(data, ord(" "))).to_pylist() == [
            text.upper().encode()
        ]
    assert cache_misses == [b" a", b" b", b" c", b" d", b" c"]
