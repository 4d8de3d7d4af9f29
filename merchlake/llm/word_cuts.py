"""Word splitters for each tokenizer type, using boundaries at which per-word encoding matches whole-text encoding."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from merchlake.llm.arrays import to_binary_array, get_binary_buffers, lengths_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

# Words are concatenated into batches, which is faster than encoding them individually.
WORDS_PER_CALL = 64

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Conventional special token format.
SPECIAL_TOKEN_PATTERN = r"<[|/\w]+>"

# Normalizers and split pattern of word-level tokenizers. None of them depends on context across whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Delimiter for concatenated words: a rare character that is a single token in a word-level vocabulary.
SEPARATOR = "~"

# A special token terminates the preceding text, so whitespace before "<" is not a split point either.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (*UNICODE_SPACE_LEAD_BYTES, ord("<"))
)


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize an Arrow string or binary array and return the flattened token IDs and per-text offsets."""
    encodings = tokenizer.encode_batch_fast(
        texts.cast(pa.large_string()).to_pylist(), add_special_tokens=False
    )
    ids = [encoding.ids for encoding in encodings]
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
    return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE, offsets[-1]), offsets


class ByteLevelSplitter:
    """Word splitter for byte-level BPE with the standard split pattern, whose tokens reproduce the input exactly."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unchanged text bytes and a mask of word starts."""
        return data, _mark_whitespace_ends(
            data, offsets
        ) | _mark_punctuation_after_letters(data)

    def encode(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, using token byte lengths to recover word boundaries within a batch."""
        data, offsets = get_binary_buffers(words)
        is_batch_start = np.append(
            ~_mark_whitespace_ends(data, offsets)[offsets[:-1]], True
        )
        is_batch_start[::WORDS_PER_CALL] = True
        ids, _ = encode_texts(tokenizer, to_binary_array(data, offsets[is_batch_start]))
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class LowerCaseSplitter:
    """Word splitter for word-level BPE, which drops whitespace and case and never merges letters with punctuation."""

    def cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized bytes (same tokens, fewer distinct words) and a mask of word starts."""
        data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
        is_word_start = _mark_whitespace_ends(data, offsets)
        # Keep an uppercase letter before a combining mark, because it composes differently from its lowercase form.
        initials = (
            np.flatnonzero(
                is_word_start[:-2] & (data[1:-1] - ord("A") < 26) & (data[2:] < 0x80)
            )
            + 1
        )
        data[initials] += ord("a") - ord("A")
        return data, is_word_start | _mark_punctuation_after_letters(data)

    def encode(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word. Words are batched with a separator, unless they contain it."""
        (separator_id,) = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        has_separator = pc.match_substring(words, SEPARATOR).to_numpy(
            zero_copy_only=False
        )
        suffix, empty = (
            pa.scalar(text.encode(), pa.large_binary())
            for text in (f" {SEPARATOR} ", "")
        )
        data, offsets = get_binary_buffers(
            pc.binary_join_element_wise(words.filter(~has_separator), suffix, empty)
        )
        ids, _ = encode_texts(
            tokenizer,
            to_binary_array(data, np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1])),
        )
        word_ends = np.flatnonzero(ids == separator_id)
        batched = to_binary_array(
            ids[ids != separator_id],
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        encoded = pa.concat_arrays(
            [
                batched,
                to_binary_array(*encode_texts(tokenizer, words.filter(has_separator))),
            ]
        )
        return encoded.take(
            np.where(
                has_separator,
                len(batched) + has_separator.cumsum(),
                (~has_separator).cumsum(),
            )
            - 1
        )


def select_word_splitter(
    config: dict, vocabulary: dict[str, int]
) -> ByteLevelSplitter | LowerCaseSplitter | None:
    """Return a splitter that is safe for the tokenizer config, or None if texts must be encoded whole."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {}
    model = config["model"]
    if not all(map(_is_plain_special_token, config["added_tokens"])):
        return None
    if normalizer.get("normalizers") == WORD_NORMALIZERS and pre_tokenizer.get(
        "pretokenizers", []
    )[:1] == [WORD_SPLIT]:
        return LowerCaseSplitter()
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_word_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if is_byte_level and not (
        pre_tokenizer["add_prefix_space"] or normalizer or has_word_markers
    ):
        return ByteLevelSplitter(vocabulary)
    return None


def _is_plain_special_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        token["special"]
        and not is_context_sensitive
        and bool(re.fullmatch(SPECIAL_TOKEN_PATTERN, token["content"], re.ASCII))
    )


def _mark_whitespace_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark each space or newline that ends a whitespace run. Both split patterns always split there."""
    is_word_start = (data == ord(" ")) | (data == ord("\n"))
    is_word_start[:-1] &= _IS_WORD_START_BYTE[data[1:]]
    is_word_start[offsets[offsets > 0] - 1] = False
    return is_word_start


def _mark_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Mark each period or comma that follows a lowercase letter. Both split patterns always split there."""
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:] = (data[:-1] - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return is_word_start
