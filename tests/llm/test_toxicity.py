import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    translate,
    when,
    xxhash64,
)

from merchlake.llm.jobs import train_toxicity_from_labels, toxicity_scores
from merchlake.llm.toxicity import (
    Features,
    ToxicityModel,
    train_toxicity_model,
    minimise_risk,
    compute_risk_and_gradient,
)
from merchlake.llm.words import HASH_BASE, WordSplitter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, rows

# Insults made up for the test.
INSULTS = ["grubwit", "snivelwump", "quaxhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_corpus(size):
    """Return (doc_id, text) rows in which every fifth document is toxic."""
    return [
        (n, prose(40, n) + f" {INSULTS[n % 3]}" * 2 * (n % 5 == 0)) for n in range(size)
    ]


def test_held_out_accuracy_on_the_corpus(spark, medium_lake):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_lake, "labels")
    }

    scored_rows = toxicity_scores(spark, medium_lake).collect()

    assert len(scored_rows) == len(read_rows(medium_lake, "documents"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    eval_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in ground_truth
    ]
    actual, predicted = np.array(
        [(ground_truth[row.doc_id], row.predicted) for row in eval_rows]
    ).T
    assert predicted[actual == 1].mean() > 0.88
    assert predicted[actual == 0].mean() < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_lake):
    documents, labels = (
        spark.read.parquet(f"{small_lake}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    rescored_df = toxicity_scores(
        spark, {"documents": documents.repartition(3), "labels": flipped_labels}
    )
    assert_same_rows(
        rescored_df.collect(), toxicity_scores(spark, small_lake).collect()
    )


def test_trains_without_negative_labels(spark, small_lake):
    documents, labels = (
        spark.read.parquet(f"{small_lake}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_toxicity_from_labels(documents, labels.where("toxic = 1"))
    predictions_df = documents.select(
        "doc_id", (model.score("text") >= 0.5).cast("int").alias("flagged")
    )
    flag_rates = dict(
        predictions_df.join(labels, "doc_id").groupBy("toxic").avg("flagged").collect()
    )
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.85


def test_detects_unlabelled_toxic_texts_with_capped_training_sample(scattered):
    documents = with_conflicting_columns(
        table(
            scattered,
            [*make_corpus(1500), *enumerate(EDGE_CASE_TEXTS, 2000), (None, "no id")],
        )
    )
    positives_df = table(
        scattered, [*zip(range(0, 500, 5)), (0,), (None,), (9999,)], "doc_id long"
    )

    model = train_toxicity_model(
        documents, positives_df, prior=0.2, max_positives=60, max_unlabelled=700
    )

    assert rows(documents.where(model.score("text") >= 0.5), "doc_id") == list(
        zip(range(0, 1500, 5))
    )
    long_text = prose(200_000, 1)
    texts = [
        None,
        "",
        "GRUBWITS! Snivelwump...",
        long_text,
        long_text + " grubwit snivelwump quaxhead" * 2000,
    ]
    scores = [
        score
        for _, score in rows(
            table(scattered, enumerate(texts)).select("doc_id", model.score("text"))
        )
    ]
    assert 0 <= scores[0] == scores[1] == min(scores)
    assert [score >= 0.5 for score in scores] == [False, False, True, False, True]


def test_toxic_near_duplicates_do_not_mask_other_insults(spark):
    near_duplicates = [(n, f"{prose(600, -1)} blortface {n}") for n in range(600, 900)]
    documents = table(spark, make_corpus(600) + near_duplicates)
    toxic_ids = [*range(0, 600, 5), *range(600, 900)]

    model = train_toxicity_model(
        documents,
        table(spark, zip(toxic_ids[::2]), "doc_id long"),
        len(toxic_ids) / 900,
    )

    assert rows(documents.where(model.score("text") >= 0.5), "doc_id") == list(
        zip(toxic_ids)
    )


@pytest.mark.parametrize(
    ("one_in", "prior"), [(20, 1 / 20), (1000, 1 / 1000), (1000, None)]
)
def test_detection_is_robust_to_class_imbalance(spark, one_in, prior):
    def make_word(number, letters):
        return translate(number.cast("string"), "0123456789", letters)

    # Each of the 600 toxic texts contains one of 60 synthetic insults. Every seventh text is held out.
    is_toxic = col("doc_id") % one_in == 0
    is_held_out = col("doc_id") % 7 == 0
    insult = when(
        is_toxic,
        make_word(expr(f"doc_id DIV {one_in} % 60 * 1371 + 100"), "qxzwvjcyhq"),
    )
    words = (
        make_word(pmod(xxhash64("doc_id", lit(position)), lit(5000)), "aeioubdgkl")
        for position in range(8)
    )
    documents = (
        spark.range(600 * one_in)
        .toDF("doc_id")
        .withColumn("text", concat_ws(" ", *words, insult))
    )

    model = train_toxicity_model(
        documents.where(~is_held_out), documents.where(is_toxic & ~is_held_out), prior
    )

    scored_df = documents.where(is_held_out).select(
        is_toxic.alias("toxic"), model.score("text").alias("score")
    )
    flag_rates = dict(
        scored_df.groupBy("toxic").agg(avg((col("score") >= 0.5).cast("int"))).collect()
    )
    assert flag_rates[True] >= 0.95 and flag_rates[False] < 0.05 / one_in


def test_scores_match_reference_from_word_and_prefix_counts(spark):
    def hash_feature(term, is_prefix):
        value = sum(
            ord(char) * HASH_BASE**position for position, char in enumerate(term, 1)
        )
        return ((~value if is_prefix else value) + 2**63) % 2**64 - 2**63

    def compute_reference_score(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        counts = Counter((word, False) for word in words)
        counts.update(
            (word[:size], True)
            for word in words
            for size in range(4, 8)
            if len(word) >= size
        )
        margin = sum(
            weight * math.sqrt(counts[feature] * 200 / (len(words) + 200))
            for feature, weight in weights.items()
        )
        return 1 / (1 + math.exp(3 - margin))

    weights = {("grubwit", False): 1.5, ("grub", True): 0.5, ("grubwit", True): 0.25}
    weights |= {("größe", True): 2, ("a", False): 1}
    vocabulary = pd.Index([hash_feature(*feature) for feature in weights])
    model = ToxicityModel(vocabulary, np.array([*weights.values()]), -3, WordSplitter())
    texts = [
        None,
        "",
        "Grub, GRUBWIT7grubwits_gru",
        "Größenwahn",
        *(text for _, text in make_corpus(30)),
        prose(9000, 1),
    ]

    actual = rows(table(spark, enumerate(texts)).select("doc_id", model.score("text")))

    assert [score for _, score in actual] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


@pytest.mark.parametrize("prior", [0.05, 0.95])
def test_risk_and_gradient_match_definitions(prior):
    rng = np.random.default_rng(1)
    matrix = (
        rng.random((30, 4))
        * (rng.random((30, 4)) < 0.5)
        * np.repeat([4, 1], [10, 20])[:, None]
    )
    positive = np.repeat([2, 1, 0], [3, 7, 20])
    unlabelled = rng.integers(1, 4, 30)
    parameters = np.append(rng.random(4), -2)

    def compute_risk_terms(theta):
        scores = 1 / (1 + np.exp(-matrix @ theta[:-1] - theta[-1]))
        positive_mean = np.repeat(scores, positive).mean()
        unlabelled_mean = np.repeat(scores, unlabelled).mean()
        return (
            np.array(
                [prior * (1 - positive_mean), unlabelled_mean - prior * positive_mean]
            )
            / prior
        )

    features = Features(*np.nonzero(matrix), matrix[matrix > 0])
    risk, gradient = compute_risk_and_gradient(
        features, positive, unlabelled, prior, parameters
    )

    assert (compute_risk_terms(parameters)[1] < 0) == (prior > 0.5)
    assert risk == pytest.approx(compute_risk_terms(parameters).clip(0).sum())
    central_diffs = [
        abs(compute_risk_terms(parameters + step)).sum()
        - abs(compute_risk_terms(parameters - step)).sum()
        for step in np.eye(5) * 1e-6
    ]
    assert gradient == pytest.approx(np.array(central_diffs) / 2e-6, abs=1e-6)


def test_prior_prevents_treating_unlabelled_positives_as_negatives():
    # Feature 0 is present in 200 of the 1,000 unlabelled texts and all 20 positives. Feature 1 is present in every text.
    toxic_indices = np.flatnonzero((np.arange(1020) < 200) | (np.arange(1020) >= 1000))
    features = Features(
        np.append(toxic_indices, np.arange(1020)),
        np.repeat([0, 1], [220, 1020]),
        np.ones(1240),
    )
    positive = np.arange(1020) >= 1000

    (toxic_weight, common_weight), bias = minimise_risk(
        features, positive, ~positive, 0.2, 2
    )
    assert toxic_weight + common_weight + bias > 0 > common_weight + bias

    (toxic_weight, common_weight), bias = minimise_risk(
        features, positive, ~positive, 0.02, 2
    )
    assert toxic_weight + common_weight + bias < 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1)], [(777, 1)]])
def test_scores_are_zero_without_positive_examples(spark, labels):
    documents = table(spark, make_corpus(10))
    model = train_toxicity_from_labels(documents, table(spark, labels, LABELS_SCHEMA))
    assert rows(documents.select(model.score("text")).distinct()) == [(0.0,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        toxicity_scores(
            spark,
            {"documents": table(spark, []), "labels": table(spark, [], LABELS_SCHEMA)},
        ).collect()
        == []
    )
