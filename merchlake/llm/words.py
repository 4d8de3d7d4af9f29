"""Split batches of texts into words, stored as NumPy arrays for the classifiers.

A word is a sequence of lowercased letters in a single script, including their combining marks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from merchlake.llm.arrays import lengths_to_offsets

# Unicode script names, indexed by script ID. ID 0 is for non-letters, and ID 1 for letters in unlisted scripts.
SCRIPTS = (
    "None Other Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana "
    "Katakana Han"
).split()
COMBINING_MARK = 255

# Unicode has no letters beyond its first four planes.
CODE_POINTS = 0x40000

HASH_BASE = 0x9E3779B97F4A7C15


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID, using the ranges in the Unicode database."""
    characters = "".join(map(chr, range(CODE_POINTS)))
    patterns = {1: r"\p{L}+", COMBINING_MARK: r"\p{M}+"}
    patterns |= {
        script_id: rf"[\p{{Script={name}}}&&\p{{L}}]+"
        for script_id, name in enumerate(SCRIPTS)
        if script_id > 1
    }
    table = np.zeros(CODE_POINTS, np.uint8)
    for script_id, pattern in patterns.items():
        for match in regex.finditer(pattern, characters, regex.V1):
            table[match.start() : match.end()] = script_id
    return table


@dataclass(frozen=True)
class Words:
    """Word spans in ``codes``: word w has offset ``starts[w]`` and length ``lengths[w]``.

    ``first[t]`` is the index of the first word of text t.
    """

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    first: np.ndarray
    sums: np.ndarray
    unshift: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word, or of its first ``prefix_length`` code points."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return (
            self.sums[self.starts + lengths] - self.sums[self.starts]
        ) * self.unshift


class WordSplitter:
    """Splits batches of texts into `Words`. Built once and serialized to the tasks."""

    def __init__(self) -> None:
        self._table = build_script_table()
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def split(self, texts: pa.Array) -> Words:
        """Split an Arrow string array into words. The array must not contain nulls."""
        lowercased = [text.lower() for text in texts.to_pylist()]
        offsets = lengths_to_offsets(np.fromiter(map(len, lowercased), np.int64) + 1)
        code_points = np.frombuffer(
            "\n".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
        )
        scripts = self._table.take(code_points, mode="clip")
        if (is_mark := scripts == COMBINING_MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
            ]

        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        start_indices = np.flatnonzero(scripts[boundaries])
        starts = boundaries[start_indices]
        if len(self._powers) < len(code_points):
            self._powers, self._inverse_powers = (
                np.full(
                    len(code_points) * 9 // 8, pow(HASH_BASE, sign, 1 << 64), np.uint64
                ).cumprod()
                for sign in (1, -1)
            )
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        lengths = boundaries[start_indices + 1] - starts
        word_offsets = np.searchsorted(starts, offsets)
        return Words(
            code_points,
            starts,
            lengths,
            scripts[starts],
            word_offsets,
            prefix_sums,
            self._inverse_powers[starts - 1],
        )
