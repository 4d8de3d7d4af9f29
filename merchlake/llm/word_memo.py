"""Cache for encoding each distinct word once. Most words in a corpus are repeats, and subword models are slow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from merchlake.llm.arrays import to_binary_array, get_binary_buffers
from merchlake.llm.columns import BatchFunction

CACHE_BYTES = 48 << 20

# Every chunk requires a full scan of the cache, so chunks are larger here than elsewhere.
CACHE_CHUNK_BYTES = 3 << 20

NEW_WORDS_PER_BATCH = 16_384


class WordCache:
    """Memoizes a function that encodes words as bytes, until the cache reaches capacity."""

    def __init__(
        self, encode_words: BatchFunction, capacity: int = CACHE_BYTES
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._encoded = pa.array([], pa.large_binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return each text's concatenated word encodings, splitting at text offsets and at ``is_word_start``."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded, word_offsets = get_binary_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            encoded, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        match_positions = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_positions[match_positions >= 0]] = np.flatnonzero(
            match_positions >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses[start : start + NEW_WORDS_PER_BATCH]
            for start in range(0, len(misses), NEW_WORDS_PER_BATCH)
        )
        encoded = pa.concat_arrays([self._encoded, *map(self._encode_words, batches)])
        if self._words.nbytes + misses.nbytes + encoded.nbytes <= self._capacity:
            self._words, self._encoded = (
                pa.concat_arrays([self._words, misses]),
                encoded,
            )
        return encoded.take(cache_indices)
