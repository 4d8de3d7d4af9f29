"""Language identification that labels the spans of mixed-language text.

A word's candidate languages are those written in its script. Character n-grams score the word for each candidate,
and Viterbi decoding finds the best label sequence, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, desc, get, lit, struct

from merchlake.llm.arrays import (
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
    to_struct_array,
)
from merchlake.llm.columns import CHUNK_SIZE, apply_in_chunks, text_or_empty
from merchlake.llm.frames import deterministic_random
from merchlake.llm.viterbi import decode_spans
from merchlake.llm.words import HASH_BASE, SCRIPTS, Words, WordSplitter

UNDETERMINED = "und"

TEXTS_PER_LANGUAGE = 5000

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS

# Interpolation weight of the all-language background distribution in each language's n-gram distribution.
SMOOTHING = 0.02

# A language uses a script if that script accounts for at least this share of its letters.
MIN_SCRIPT_SHARE = 0.02

# Scores are integers in units of 1 / SCORE_SCALE nats. A single word's evidence is capped below the switch penalty.
SCORE_SCALE = 64
WORD_EVIDENCE = 6 * SCORE_SCALE
SWITCH_PENALTY = 10.0
EXCLUDED_SCORE = -(1 << 20)

RESULT_SCHEMA = "lang string, score double, spans array<struct<lang:string,first_word:long,n_words:long,n_letters:long>>"


class NgramScores(NamedTuple):
    """Sparse (CSR) scores per n-gram bucket and language, relative to a language in which the bucket was not observed.

    The entries of bucket b start at ``offsets[b]``. Only observed pairs are stored, so languages with few texts use
    little memory and there is no limit on their number.
    """

    offsets: np.ndarray
    languages: np.ndarray
    scores: np.ndarray

    def summed(self, ngrams: list[np.ndarray], num_languages: int) -> np.ndarray:
        """Return the scores per position and language, summed over the equal-length bucket arrays in ``ngrams``."""
        is_used = np.zeros(NUM_BUCKETS, bool)
        for buckets in ngrams:
            is_used[buckets] = True
        lengths = np.diff(self.offsets)[is_used]
        entries = concat_ranges(self.offsets[:-1][is_used], lengths)
        bucket_to_row = np.cumsum(is_used) - 1
        table = np.zeros((len(lengths), num_languages), np.int16)
        table[np.repeat(np.arange(len(lengths)), lengths), self.languages[entries]] = (
            self.scores[entries]
        )
        return sum(table.take(bucket_to_row[buckets], axis=0) for buckets in ngrams)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model: languages (most common first), their scripts, n-gram scores and log priors."""

    languages: list[str]
    uses_script: np.ndarray
    gram_scores: NgramScores
    priors: np.ndarray
    splitter: WordSplitter

    def identify(
        self, text: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct of the text's main ``lang``, a ``score`` from 0 to 1, and its ordered word ``spans``.

        ``lang`` is the language whose spans contain the most letters; ties go to the more common language. The score
        is those spans' share of all letters, multiplied by the probability that they are in that language.
        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
        Words in a script that no known language uses join the surrounding span, but count toward no language's letters.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
                f"struct<{RESULT_SCHEMA}>"
            )

        def identify_batch(texts: pa.Array) -> pa.Array:
            return self._identify(
                self.splitter.split(texts), round(switch_penalty * SCORE_SCALE)
            )

        chunk_size = 8 * CHUNK_SIZE // max(len(self.languages), 8)
        return apply_in_chunks(
            text_or_empty(text), lambda: identify_batch, RESULT_SCHEMA, chunk_size
        )

    def _identify(self, words: Words, penalty: int) -> pa.Array:
        scores = self._word_scores(words)
        has_words = np.diff(words.first) > 0
        scores[words.first[:-1][has_words]] += self.priors
        starts, labels = decode_spans(scores, words.first, penalty)

        known_letter_counts = np.add.reduceat(
            words.lengths * self.uses_script.any(axis=1)[words.scripts], starts
        )
        letter_counts = np.add.reduceat(words.lengths, starts)
        text_idx = np.searchsorted(words.first, starts, "right") - 1
        letters_by_language, evidence = np.zeros(
            (2, len(has_words), len(self.languages))
        )
        np.add.at(letters_by_language, (text_idx, labels), known_letter_counts)
        main_language = letters_by_language.argmax(axis=1)
        share = letters_by_language.max(axis=1) / np.maximum(
            np.bincount(text_idx, letter_counts, len(main_language)), 1
        )

        is_main = labels == main_language[text_idx]
        np.add.at(
            evidence,
            text_idx[is_main],
            np.add.reduceat(scores, starts, dtype=np.int64)[is_main] / SCORE_SCALE,
        )
        odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(main_language)), main_language] / odds.sum(
            axis=1
        )

        names = pa.array([*self.languages, UNDETERMINED])
        spans = to_struct_array(
            lang=names.take(labels),
            first_word=starts - words.first[text_idx],
            n_words=np.diff(starts, append=len(scores)),
            n_letters=letter_counts,
        )
        return to_struct_array(
            lang=names.take(np.where(has_words, main_language, len(self.languages))),
            score=share * confidence,
            spans=to_list_array(spans, np.searchsorted(starts, words.first)),
        )

    def _word_scores(self, words: Words) -> np.ndarray:
        """Score each word in each language, relative to its best-scoring language. Distinct words are scored once."""
        word_ids, unique_idx, ngrams, offsets = _extract_ngrams(words)
        letter_scores = self.gram_scores.summed(ngrams, len(self.languages))
        scores = np.add.reduceat(letter_scores, offsets[:-1], dtype=np.int64)

        candidates = self.uses_script[words.scripts[unique_idx]]
        best_scores = np.where(candidates, scores, scores.min(initial=0)).max(
            axis=1, keepdims=True
        )
        scores = np.where(
            candidates, np.maximum(scores - best_scores, -WORD_EVIDENCE), EXCLUDED_SCORE
        )
        return (
            (scores * candidates.any(axis=1, keepdims=True))
            .astype(np.int32)
            .take(word_ids, axis=0)
        )


def train_language_model(
    documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` columns of ``documents``, skipping rows where either is null.

    Priors are computed from all rows. N-grams are counted on a deduplicated sample of about ``texts_per_language``
    texts per language, selected by a hash of the text. Tasks emit only their counts. There is no limit on the number
    of languages or on text length. Other columns are ignored.
    """
    labelled = documents.select("lang", "text").where(col("lang") != UNDETERMINED)
    doc_counts = (
        labelled.groupBy("lang").count().orderBy(desc("count"), "lang").collect()
    )
    language_id = (
        array_position(
            lit([name for name, _ in doc_counts]).cast("array<string>"), col("lang")
        )
        - 1
    )
    sample_fraction = get(
        lit([texts_per_language / count for _, count in doc_counts]),
        language_id.cast("int"),
    )
    splitter = WordSplitter()
    feature_counts = (
        labelled.where(deterministic_random("text") < sample_fraction)
        .select(language_id.alias("language"), text_or_empty("text").alias("text"))
        .distinct()
        .mapInArrow(
            partial(_count_ngrams_and_scripts, splitter),
            "row long, language long, count long",
        )
        .groupBy("row", "language")
        .agg(F.sum("count"))
        .toArrow()
    )
    feature_ids, language_ids, counts = map(
        np.asarray,
        feature_counts.sort_by(
            [("row", "ascending"), ("language", "ascending")]
        ).columns,
    )

    observed_ids, languages = np.unique(language_ids, return_inverse=True)
    is_ngram = feature_ids < NUM_BUCKETS
    letter_counts = np.zeros((len(SCRIPTS), len(observed_ids)))
    letter_counts[feature_ids[~is_ngram] - NUM_BUCKETS, languages[~is_ngram]] = counts[
        ~is_ngram
    ]
    doc_counts = [doc_counts[index] for index in observed_ids]
    priors = np.log([count / doc_counts[0][1] for _, count in doc_counts]) * SCORE_SCALE
    return LanguageModel(
        [name for name, _ in doc_counts],
        letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
        _compute_ngram_scores(
            feature_ids[is_ngram], languages[is_ngram], counts[is_ngram]
        ),
        priors.round().astype(np.int32),
        splitter,
    )


def _compute_ngram_scores(
    buckets: np.ndarray, languages: np.ndarray, counts: np.ndarray
) -> NgramScores:
    totals = np.bincount(languages, counts)
    frequencies = counts / totals[languages]
    ratios = frequencies / np.bincount(buckets, frequencies)[buckets] * len(totals)
    # Each letter ends one n-gram of every length, so divide by MAX_NGRAM_LENGTH to count it only once.
    scores = (
        np.log1p((1 - SMOOTHING) / SMOOTHING * ratios) * SCORE_SCALE / MAX_NGRAM_LENGTH
    )
    offsets = lengths_to_offsets(np.bincount(buckets, minlength=NUM_BUCKETS))
    return NgramScores(
        offsets, languages.astype(np.int32), scores.round().astype(np.int16)
    )


def _count_ngrams_and_scripts(
    splitter: WordSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram bucket counts and script letter counts per batch and language. Script rows start at NUM_BUCKETS."""
    for batch in batches:
        for language in np.unique(batch["language"]):
            texts = batch["text"].filter(batch["language"].to_numpy() == language)
            counts = np.zeros(NUM_BUCKETS + len(SCRIPTS), np.int64)
            for row_slice in iter_row_slices(get_binary_buffers(texts)[1], CHUNK_SIZE):
                words = splitter.split(texts[row_slice])
                word_ids, _, ngrams, offsets = _extract_ngrams(words)
                occurrences = np.repeat(np.bincount(word_ids), np.diff(offsets))
                for buckets in ngrams:
                    np.add.at(counts, buckets, occurrences)
                np.add.at(counts[NUM_BUCKETS:], words.scripts, words.lengths)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "row": nonzero,
                    "language": np.full(len(nonzero), language),
                    "count": counts[nonzero],
                }
            )


def _extract_ngrams(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Extract the hashed character n-grams of the distinct words.

    Returns each word's id among the distinct words; the index of one occurrence of each distinct word; for each n, the
    buckets of the n-grams ending at each letter and at the end-of-word boundary; and the word offsets in those arrays.
    """
    word_ids, hashes = pd.factorize(words.hashes())
    unique_idx = np.empty(len(hashes), np.int64)
    unique_idx[word_ids] = np.arange(len(word_ids))
    lengths = words.lengths[unique_idx] + 1
    offsets = lengths_to_offsets(lengths)
    codes = words.codes[concat_ranges(words.starts[unique_idx], lengths)].astype(
        np.uint64
    )
    codes[offsets[1:] - 1] = ord(" ")

    ngrams = []
    context = np.zeros(len(codes), np.uint64)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashed = (context + codes) * np.uint64(HASH_BASE)
        ngrams.append((hashed >> (64 - BUCKET_BITS)).view(np.int64))
        context = np.roll(hashed ^ (hashed >> 29), 1)
        context[offsets[:-1]] = length << 32
    return word_ids, unique_idx, ngrams, offsets
