import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, substring

from merchlake.llm.arrays import lengths_to_offsets
from merchlake.llm.jobs import document_languages
from merchlake.llm.language_id import train_language_model
from merchlake.llm.viterbi import decode_spans
from merchlake.llm.words import HASH_BASE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

ENGLISH = (
    "the weather was cold and the children would rather stay at home with their books"
)
GERMAN = "das Wetter ist kalt und die Kinder möchten lieber mit ihren Büchern zu Hause bleiben"
RUSSIAN = "погода была холодной и дети остались дома со своими книгами"
JAPANESE = "天気が寒いので子供たちは家で本を読みます"


@pytest.fixture(scope="module")
def identify(scattered):
    examples = [(ENGLISH, "en")] * 3 + [
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (JAPANESE, "ja"),
    ]
    examples += [(GERMAN, None), (None, "de"), ("123", "digits"), (GERMAN, "und")]
    documents_df = table(
        scattered, ((None, *example) for example in examples), DOCUMENTS_SCHEMA
    )
    model = train_language_model(with_conflicting_columns(documents_df))
    assert model.languages == ["en", "de", "ja", "ru"]

    def predict(*texts, **options):
        predictions = (
            table(scattered, enumerate(texts))
            .select("doc_id", model.identify("text", **options))
            .collect()
        )
        return [result for _, result in sorted(predictions)]

    return predict


def run_viterbi_reference(scores, penalty):
    """Return the best path score using the standard Viterbi recurrence."""
    transition_costs = penalty * (1 - np.eye(scores.shape[1], dtype=int))
    path_scores = np.zeros(scores.shape[1], int)
    for emission_scores in scores:
        path_scores = (path_scores[:, None] - transition_costs).max(
            axis=0
        ) + emission_scores
    return path_scores.max()


@pytest.mark.parametrize("penalty", [0, 7, 40, 100_000])
def test_decoded_spans_form_optimal_path(penalty):
    offsets = lengths_to_offsets(np.array([0, 1, 127, 0, 128, 129, 2, 3000, 0]))
    scores = np.random.default_rng(penalty).integers(-10, 1, (offsets[-1], 4), np.int32)

    starts, labels = decode_spans(scores, offsets, penalty)

    path = np.repeat(labels, np.diff(starts, append=len(scores)))
    for start, stop in pairwise(offsets):
        num_switches = np.count_nonzero(np.diff(path[start:stop]))
        path_score = (
            scores[np.arange(start, stop), path[start:stop]].sum()
            - penalty * num_switches
        )
        assert path_score == run_viterbi_reference(scores[start:stop], penalty)


def hash_ngrams_reference(word):
    for end, length in product(range(1, len(word) + 2), range(1, 5)):
        state = max(length - end, 0) << 32
        for char in f"{word} "[max(end - length, 0) : end]:
            hash_value = (state + ord(char)) * HASH_BASE % 2**64
            state = hash_value ^ hash_value >> 29
        yield hash_value >> 47


def test_word_labels_match_brute_force(identify):
    examples = {
        "en": ENGLISH.split(),
        "de": GERMAN.lower().split(),
        "ru": RUSSIAN.split(),
    }
    # The Japanese example is split into words at script boundaries.
    training_words = examples | {
        "ja": "天気 が 寒 いので 子供 たちは 家 で 本 を 読 みます".split()
    }
    counts = {
        lang: Counter(ngram for word in words for ngram in hash_ngrams_reference(word))
        for lang, words in training_words.items()
    }

    def score_word(word):
        scores = dict.fromkeys(["ru"] if word[0] > "ÿ" else ["en", "de"], 0)
        for ngram, lang in product(hash_ngrams_reference(word), scores):
            frequencies = {
                label: counts[label][ngram] / counts[label].total() for label in counts
            }
            scores[lang] += round(
                16
                * math.log(
                    1 + 49 * 4 * frequencies[lang] / (sum(frequencies.values()) or 1)
                )
            )
        return {
            lang: max(score - max(scores.values()), -6 * 64)
            for lang, score in scores.items()
        }

    def score_path(scores, path):
        prior = 0 if path[0] == "en" else round(64 * math.log(1 / 3))
        return (
            prior
            + sum(map(dict.get, scores, path))
            - 2 * 64 * sum(a != b for a, b in pairwise(path))
        )

    rng = random.Random(4)
    vocabulary = sum(examples.values(), [])
    texts = [
        [
            word[rng.randrange(len(word)) :]
            for word in rng.choices(vocabulary, k=1 + n % 7)
        ]
        for n in range(60)
    ]

    for words, prediction in zip(
        texts, identify(*map(" ".join, texts), switch_penalty=2)
    ):
        scores, path = list(map(score_word, words)), [
            span.lang for span in prediction.spans for _ in range(span.n_words)
        ]
        assert score_path(scores, path) == max(
            score_path(scores, candidate) for candidate in product(*scores)
        )
        assert prediction.lang == max(
            examples,
            key=lambda lang: sum(
                len(w) for w, label in zip(words, path) if label == lang
            ),
        )


def test_supports_300_languages(spark):
    documents_df = table(
        spark, ((n, prose(60, n), f"made-up {n}") for n in range(300)), DOCUMENTS_SCHEMA
    )
    model = train_language_model(documents_df)
    assert (
        documents_df.filter(
            model.identify(substring("text", 1, 150))["lang"] == col("lang")
        ).count()
        == 300
    )


def test_splits_mixed_language_text_into_spans(identify):
    mixed, loanword, mixed_script = identify(
        f"{ENGLISH}. {GERMAN}, {GERMAN}! {JAPANESE}",
        f"{ENGLISH} Kinder {ENGLISH}",
        f"{ENGLISH} дети {ENGLISH}",
    )
    assert [tuple(span[:2]) for span in mixed.spans] == [
        ("en", 0),
        ("de", 15),
        ("ja", 45),
    ]
    assert mixed.lang == "de"
    assert mixed.score == pytest.approx(
        mixed.spans[1].n_letters / sum(span.n_letters for span in mixed.spans)
    )
    assert [span.lang for span in loanword.spans] == ["en"]
    assert [tuple(span[:3]) for span in mixed_script.spans] == [
        ("en", 0, 15),
        ("ru", 15, 1),
        ("en", 16, 15),
    ]


def test_low_switch_penalty_allows_single_word_spans(identify):
    (prediction,) = identify(f"{ENGLISH} Büchern {ENGLISH}", switch_penalty=2)
    assert [span.lang for span in prediction.spans] == ["en", "de", "en"]


def test_handles_text_without_letters_or_in_unknown_script(identify):
    predictions = identify(None, "", " 12 + 3 🙂 ́", "Ελληνικό κείμενο", "новые слова")
    assert [(row.lang, row.score) for row in predictions] == [("und", 0)] * 3 + [
        ("en", 0),
        ("ru", 1),
    ]


def test_long_text_is_not_truncated_and_rows_are_scored_independently(identify):
    *edge_case_results, long_result = identify(
        *EDGE_CASE_TEXTS, f"{ENGLISH} " * 8000 + f"{GERMAN} " * 12_000
    )
    assert (long_result.lang, [span.n_words for span in long_result.spans]) == (
        "de",
        [120_000, 180_000],
    )
    assert edge_case_results[::-1] == identify(*EDGE_CASE_TEXTS[::-1])


def test_held_out_accuracy_on_corpus(spark, small_lake):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(small_lake, "documents")
    }
    documents_df = spark.read.parquet(f"{small_lake}/documents.parquet")
    masked_df = documents_df.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )

    predictions = document_languages(spark, small_lake).collect()

    assert len(predictions) == len(true_labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert_same_rows(
        document_languages(spark, {"documents": masked_df.repartition(3)}).collect(),
        predictions,
    )


def test_language_is_undetermined_without_training_examples(spark):
    result_df = document_languages(
        spark, {"documents": table(spark, [(1, ENGLISH, None)], DOCUMENTS_SCHEMA)}
    )
    assert rows(result_df, "lang_pred", "score", "spans") == [("und", 0.0, [])]
    assert (
        document_languages(
            spark, {"documents": table(spark, [], DOCUMENTS_SCHEMA)}
        ).collect()
        == []
    )
