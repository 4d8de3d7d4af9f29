"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from merchlake.llm.arrays import to_binary_array, get_binary_buffers
from merchlake.llm.columns import (
    CHUNK_SIZE,
    BatchFunction,
    apply_in_chunks,
    text_or_empty,
)
from merchlake.llm.word_cuts import TOKEN_DTYPE, encode_texts, select_word_splitter
from merchlake.llm.word_memo import CACHE_CHUNK_BYTES, WordCache

VOCABULARY_CACHE_SIZE = 4


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class DocumentTokenizer:
    """Encodes full texts to the same ids as the ``tokenizers`` library and appends ``end_id`` to each.

    The contents of the vocabulary file are shipped to executors with the job. Null or empty texts encode to just the
    end id. Special token strings in a text are encoded as special tokens by default. Set ``specials_as_text`` to
    encode them as ordinary text, which prevents documents from injecting control tokens.
    """

    def __init__(self, path: str, end_id: int, specials_as_text: bool = False) -> None:
        self._definition = Path(path).read_text("utf-8")
        self._specials_as_text = specials_as_text
        self._end = np.array(end_id, TOKEN_DTYPE).tobytes()
        vocabulary = _loaded(self._definition, specials_as_text).get_vocab()
        self.id_count = max(end_id, *vocabulary.values()) + 1
        self._words = select_word_splitter(json.loads(self._definition), vocabulary)

    def tokens(self, text: Column | str) -> Column:
        """Return each text's token ids as a binary column of little-endian unsigned 32-bit integers."""
        return apply_in_chunks(
            text_or_empty(text), self.start, "binary", self.chunk_bytes
        )

    @property
    def chunk_bytes(self) -> int:
        """The number of bytes of text to encode per chunk."""
        return CACHE_CHUNK_BYTES if self._words else CHUNK_SIZE

    def start(self) -> BatchFunction:
        """Create a per-task encoder that maps non-null Arrow strings to binary-packed token ids."""
        tokenizer = _loaded(self._definition, self._specials_as_text)
        word_cache = WordCache(lambda words: self._words.encode(tokenizer, words))
        end_token, separator = (
            pa.scalar(value, pa.large_binary()) for value in (self._end, b"")
        )

        def encode(texts: pa.Array) -> pa.Array:
            if self._words:
                data, offsets = get_binary_buffers(texts)
                data, is_word_start = self._words.cut(data, offsets)
                token_ids = word_cache.encode(data, offsets, is_word_start)
            else:
                token_ids = to_binary_array(*encode_texts(tokenizer, texts))
            return pc.binary_join_element_wise(token_ids, end_token, separator)

        return encode


@lru_cache(maxsize=VOCABULARY_CACHE_SIZE)
def _loaded(definition: str, specials_as_text: bool) -> Tokenizer:
    """Load the tokenizer for a definition and cache it for all tasks on this worker.

    The library leaks a few MB for every tokenizer that has encoded text, even after the tokenizer is released. Workers
    are reused across tasks, so creating a tokenizer per task would cause unbounded memory growth.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer
