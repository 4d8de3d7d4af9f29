"""A toxicity classifier trained on confirmed toxic (positive) and unlabelled texts.

Moderators label texts as toxic far more often than as non-toxic. Non-negative positive-unlabelled (nnPU) learning
(Kiryo et al., NeurIPS 2017) needs no negative labels. Unlabelled data is a mixture with a known fraction of positives,
the class prior, so the risk on negatives is the unlabelled risk minus the prior-weighted risk on positives.

The model is linear over words and word prefixes. Its weights are non-negative, so benign words cannot offset toxic
ones.

Toxic texts can be so rare that a corpus sample contains almost none. The initial sample is therefore only used to
filter out clearly common features, and the rest are counted over the full corpus. Training then samples only texts
that contain a selected feature. All other texts have an all-zero feature vector and are represented by a single row
weighted by their count.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    size,
    sqrt,
    xxhash64,
)

from merchlake.functions.numbers import clamp_non_negative, sums
from merchlake.llm.arrays import to_list_array, to_struct_array
from merchlake.llm.columns import apply_in_chunks, text_or_empty
from merchlake.llm.frames import bounded_sample
from merchlake.llm.words import Words, WordSplitter
from merchlake.sources.scratch import materialize, working_folder

THRESHOLD = 0.5

MAX_POSITIVES, MAX_UNLABELLED = 4000, 16_000

PREFIX_LENGTHS = (4, 5, 6, 7)

# Feature values are the square root of term density, smoothed by adding this many words to the text length.
PADDING_WORDS = 200

# Per-feature minimums: the number of positive texts containing it, and the estimated toxic fraction of texts that do.
MIN_SUPPORT, MIN_PURITY = 3, 0.5

# Screening drops a feature only if it is still too common after allowing for this many standard errors.
SCREENING_STD_ERRORS = 3

# Select the top features per positive text so that near-duplicates cannot dominate the vocabulary.
TOP_FEATURES_PER_TEXT = 10

# Number of highest-purity features used to estimate the class prior when none is given.
NUM_ANCHOR_FEATURES = 10

# Full-batch Adam (Kingma and Ba, ICLR 2015). Stop when the mean risk over STRETCH steps improves by less than SETTLED.
RATE, MOMENTUM, SQUARE_MOMENTUM = 0.1, 0.9, 0.999
STRETCH, SETTLED = 50, 1e-4

# L1 penalty, measured in false negatives, for a weight large enough to classify a text as toxic on its own.
WEIGHT_PENALTY = 0.01


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def only(self, columns: np.ndarray) -> "Features":
        """Select the given columns and reindex them in that order."""
        new_columns = pd.Index(columns).get_indexer(self.columns)
        return Features(
            *(
                array[new_columns >= 0]
                for array in (self.rows, new_columns, self.values)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per feature hash and a bias."""

    vocabulary: pd.Index
    weights: np.ndarray
    bias: float
    splitter: WordSplitter

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 for the full text. Null and empty texts get the model's minimum score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(self.splitter.split(texts), self.vocabulary)
            return pa.array(
                _predict_scores(features, self.weights, self.bias, len(texts))
            )

        return apply_in_chunks(text_or_empty(text), lambda: score_batch, "double")


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Train a model on ``documents``, using those listed in ``confirmed`` as positive examples.

    ``prior`` is the fraction of documents that are toxic, and is estimated from the texts if omitted. The tables are
    joined on ``doc_id``. Features are counted over the full, untruncated text of every document. Training then uses
    hash-based samples of up to ``max_positives`` confirmed documents and ``max_unlabelled`` documents that contain a
    selected feature. Duplicate confirmed ids resolve to their lexicographically smallest text, rows with a null id are
    dropped, and other columns are ignored. If there is no training signal (e.g. empty tables), every text scores 0.
    """
    if prior is not None and not 0 <= prior <= 1:
        raise ValueError(f"the class prior is a share, not {prior}")
    splitter = WordSplitter()
    documents = documents.select("doc_id", "text").dropna(subset="doc_id")
    untrained_model = ToxicityModel(
        pd.Index([], np.int64), np.empty(0), -math.inf, splitter
    )
    with working_folder(documents.sparkSession) as scratch_dir:
        sample = materialize(
            _sample_training_data(documents, confirmed, max_positives, max_unlabelled),
            scratch_dir,
        )
        candidates = _screen_features(sample, splitter, prior, scratch_dir)
        if prior == 0 or candidates.empty:
            return untrained_model
        entries = _encode_sparse_row(splitter, candidates)
        corpus = materialize(documents.select("doc_id", entries), scratch_dir)
        toxic_rows = sample.where("positive > 0").select(
            xxhash64("text").alias("order"), "positive", entries
        )
        toxic_rows = toxic_rows.toArrow().sort_by("order")
        positives = _to_feature_matrix(toxic_rows)
        pos_counts = toxic_rows["positive"].to_numpy()
        n_docs = corpus.count()

        counts = _count_corpus_features(corpus, positives, pos_counts, len(candidates))
        prior = prior or _estimate_prior(counts, pos_counts.sum() / n_docs)
        selected = _select_top_features(
            positives,
            _rank_discriminative_features(counts, prior, pos_counts.sum() / n_docs),
        )
        if not len(selected):
            return untrained_model
        unlabelled, unl_counts = _sample_unlabelled(
            corpus, selected, n_docs, max_unlabelled
        )

    parts = zip(
        positives.only(selected),
        unlabelled._replace(rows=unlabelled.rows + len(pos_counts)),
    )
    pos_weights = np.pad(pos_counts, (0, len(unl_counts)))
    unl_weights = np.pad(unl_counts, (len(pos_counts), 0))
    weights, bias = minimise_risk(
        Features(*map(np.concatenate, parts)),
        pos_weights,
        unl_weights,
        prior,
        len(selected),
    )
    return ToxicityModel(candidates[selected], weights, bias, splitter)


def compute_risk_and_gradient(
    features: Features,
    pos_weights: np.ndarray,
    unl_weights: np.ndarray,
    prior: float,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the nnPU risk and the update gradient for ``parameters`` (the feature weights followed by the bias).

    The risk uses the sigmoid loss: ``1 - mean_score(P) + max(0, mean_score(U) / prior - mean_score(P))``.
    ``pos_weights`` and ``unl_weights`` give each text's frequency in the positive set P and the unlabelled set U. The
    clamped term estimates the false positives per toxic text. It can only become negative through overfitting, in
    which case its gradient is reversed to increase it.
    """
    pos_coef = pos_weights / pos_weights.sum()
    neg_coef = unl_weights / unl_weights.sum() / prior - pos_coef
    scores = _predict_scores(
        features, parameters[:-1], parameters[-1], len(pos_weights)
    )
    neg_risk = (neg_coef * scores).sum()
    margin_grad = (
        (math.copysign(1, neg_risk) * neg_coef - pos_coef) * scores * (1 - scores)
    )
    weight_grad = np.bincount(
        features.columns,
        margin_grad[features.rows] * features.values,
        len(parameters) - 1,
    )
    return 1 - (pos_coef * scores).sum() + max(neg_risk, 0), np.append(
        weight_grad, margin_grad.sum()
    )


def minimise_risk(
    features: Features,
    pos_weights: np.ndarray,
    unl_weights: np.ndarray,
    prior: float,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising the risk from `compute_risk_and_gradient` until convergence.

    The sigmoid loss saturates far from the threshold, so initialisation puts an average toxic text on the threshold.
    """
    bias = math.log(prior / max(1 - prior, prior))
    mean_feature_sum = np.average(
        np.bincount(features.rows, features.values, len(pos_weights)),
        weights=pos_weights,
    )
    parameters = np.append(np.full(n_features, -bias / mean_feature_sum), bias)
    penalties = np.append(
        np.full(n_features, WEIGHT_PENALTY / pos_weights.sum() / (1 - bias)), 0
    )
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    risks = []
    while (
        len(risks) < 2 * STRETCH
        or np.mean(risks[-STRETCH:]) < np.mean(risks[-2 * STRETCH : -STRETCH]) - SETTLED
    ):
        risk, gradient = compute_risk_and_gradient(
            features, pos_weights, unl_weights, prior, parameters
        )
        risks.append(risk + (penalties * parameters).sum())
        first_moment += (1 - MOMENTUM) * (gradient + penalties - first_moment)
        second_moment += (1 - SQUARE_MOMENTUM) * (
            (gradient + penalties) ** 2 - second_moment
        )
        parameters -= (
            RATE
            * first_moment
            / (np.sqrt(second_moment / (1 - SQUARE_MOMENTUM ** len(risks))) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sample_training_data(
    documents: DataFrame, confirmed: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Sample distinct texts with their ``positive`` and ``unlabelled`` counts. Only sampled texts are shuffled."""
    doc_ids = documents.select("doc_id")
    positives = bounded_sample(
        confirmed.select("doc_id").distinct().join(doc_ids.distinct(), "doc_id"),
        max_positives,
    )
    sampled_ids = positives.selectExpr("doc_id", "true AS positive").union(
        bounded_sample(doc_ids, max_unlabelled).selectExpr("doc_id", "false")
    )
    return (
        documents.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "positive")
        .agg(F.min(text_or_empty("text")).alias("text"))
        .groupBy("text")
        .agg(
            count_if("positive").alias("positive"),
            count_if(~col("positive")).alias("unlabelled"),
        )
    )


def _count_features(sample: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Count positive and unlabelled documents for each feature in at least ``MIN_SUPPORT`` distinct positive texts."""

    def extract_distinct_hashes(texts: pa.Array) -> pa.Array:
        rows, hashes = _hash_words_and_prefixes(splitter.split(texts))
        columns, unique_hashes = pd.factorize(hashes)
        rows, columns = np.divmod(
            np.sort(pd.unique(rows * len(unique_hashes) + columns)), len(unique_hashes)
        )
        return to_list_array(
            unique_hashes[columns], np.searchsorted(rows, np.arange(len(texts) + 1))
        )

    return (
        sample.withColumn(
            "feature",
            explode(
                apply_in_chunks(
                    col("text"), lambda: extract_distinct_hashes, "array<long>"
                )
            ),
        )
        .groupBy("feature")
        .agg(
            count_if(col("positive") > 0).alias("support"),
            *sums("positive", "unlabelled"),
        )
        .where(col("support") >= MIN_SUPPORT)
    )


def _screen_features(
    sample: DataFrame, splitter: WordSplitter, prior: float | None, scratch_dir: str
) -> pd.Index:
    """Return candidate features from the positive texts, excluding those too common in the unlabelled sample."""
    n_positives, n_unlabelled = sample.select(*sums("positive", "unlabelled")).first()
    counts = materialize(_count_features(sample, splitter), scratch_dir)
    if counts.isEmpty():
        return pd.Index([], np.int64)
    lower_bound = clamp_non_negative(
        col("unlabelled") - SCREENING_STD_ERRORS * sqrt("unlabelled")
    )
    if prior is None:
        # Each feature's unlabelled-to-positive frequency ratio is at least the prior, so the minimum is an upper bound.
        upper_bound = (
            col("unlabelled")
            + SCREENING_STD_ERRORS * sqrt("unlabelled")
            + SCREENING_STD_ERRORS**2
        )
        prior = (
            counts.select(F.min(upper_bound / col("positive"))).first()[0]
            * n_positives
            / n_unlabelled
        )
    expected_toxic = col("positive") * (prior * n_unlabelled / n_positives)
    candidates = (
        counts.where(expected_toxic >= MIN_PURITY * lower_bound)
        .select("feature")
        .toArrow()
    )
    return pd.Index(np.sort(candidates["feature"].to_numpy()))


def _encode_sparse_row(splitter: WordSplitter, vocabulary: pd.Index) -> Column:
    """Return an ``entries`` column that encodes ``text`` as one sparse row of a `Features` matrix."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(splitter.split(texts), vocabulary)
        entries = to_struct_array(
            column=features.columns.astype(np.int32),
            value=features.values.astype(np.float32),
        )
        return to_list_array(
            entries, np.searchsorted(features.rows, np.arange(len(texts) + 1))
        )

    sparse_row = apply_in_chunks(
        text_or_empty("text"),
        lambda: encode_batch,
        "array<struct<column:int,value:float>>",
    )
    return sparse_row.alias("entries")


def _to_feature_matrix(table: pa.Table) -> Features:
    entries = table["entries"].combine_chunks()
    return Features(
        *map(np.asarray, (entries.value_parent_indices(), *entries.flatten().flatten()))
    )


def _count_corpus_features(
    corpus: DataFrame, positives: Features, pos_counts: np.ndarray, n_features: int
) -> pd.DataFrame:
    """Return each feature's ``support`` (distinct positive texts) and ``positive``/``unlabelled`` document counts."""
    doc_counts = (
        corpus.select(explode("entries.column").alias("column"))
        .groupBy("column")
        .count()
        .toArrow()
    )
    return pd.DataFrame(
        {
            "support": np.bincount(positives.columns, minlength=n_features),
            "positive": np.bincount(
                positives.columns, pos_counts[positives.rows], n_features
            ),
            "unlabelled": np.bincount(
                doc_counts["column"], doc_counts["count"], n_features
            ),
        }
    )


def _estimate_prior(counts: pd.DataFrame, size_ratio: float) -> float:
    """Estimate the class prior from anchor features (Blanchard et al., 2010).

    For a feature that occurs only in toxic texts, the unlabelled-to-positive frequency ratio equals the prior. Anchors
    are the features whose positive-to-unlabelled ratio has the highest lower bound at two standard errors.
    """
    ratio_lower_bound = (
        counts.positive
        * (1 - 2 / np.sqrt(counts.support))
        / (np.sqrt(counts.unlabelled) + 1) ** 2
    )
    anchor_totals = counts.loc[
        ratio_lower_bound.nlargest(NUM_ANCHOR_FEATURES).index
    ].sum()
    return min(
        (anchor_totals.unlabelled + 1) / anchor_totals.positive * size_ratio, 1.0
    )


def _rank_discriminative_features(
    counts: pd.DataFrame, prior: float, size_ratio: float
) -> np.ndarray:
    """Return the indices of features overrepresented in positive texts, by descending support-weighted log lift."""
    lift = counts.positive / (counts.unlabelled + 1) / size_ratio
    # A feature that occurs only in toxic texts has a lift of 1 / prior; anything higher is sampling noise.
    scores = counts.support * np.log(np.minimum(lift, 1 / prior))
    return (
        scores[prior * lift >= MIN_PURITY]
        .sort_values(ascending=False, kind="stable")
        .index.to_numpy()
    )


def _select_top_features(positives: Features, candidates: np.ndarray) -> np.ndarray:
    """Return the candidates that rank in the top ``TOP_FEATURES_PER_TEXT`` for at least one positive text."""
    rows, ranks, _ = positives.only(candidates)
    is_top_k = (
        np.arange(len(rows)) - np.searchsorted(rows, rows) < TOP_FEATURES_PER_TEXT
    )
    return candidates[np.unique(ranks[np.lexsort((ranks, rows))][is_top_k])]


def _sample_unlabelled(
    corpus: DataFrame, selected: np.ndarray, n_docs: int, limit: int
) -> tuple[Features, np.ndarray]:
    """Sample texts that contain a selected feature and return their feature matrix and sample weights.

    Each weight is the number of texts the row represents. A final all-zero row represents texts with no such feature.
    """
    entries = F.filter("entries", lambda entry: entry["column"].isin(selected.tolist()))
    matched_docs = corpus.withColumn("entries", entries).where(size("entries") > 0)
    n_matched = matched_docs.count()
    sample = bounded_sample(matched_docs, limit).toArrow()
    return _to_feature_matrix(sample).only(selected), np.append(
        np.full(len(sample), n_matched / len(sample)), n_docs - n_matched
    )


def _hash_words_and_prefixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    text_indices = words.texts
    rows, hashes = [text_indices], [words.hashes()]
    for prefix_length in PREFIX_LENGTHS:
        is_long_enough = words.lengths >= prefix_length
        rows.append(text_indices[is_long_enough])
        hashes.append(~words.hashes(prefix_length)[is_long_enough])
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _extract_features(words: Words, vocabulary: pd.Index) -> Features:
    rows, hashes = _hash_words_and_prefixes(words)
    columns = vocabulary.get_indexer(hashes)
    in_vocabulary = columns >= 0
    flat_indices, counts = np.unique(
        rows[in_vocabulary] * len(vocabulary) + columns[in_vocabulary],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    return Features(
        rows,
        columns,
        np.sqrt(counts * PADDING_WORDS / (np.diff(words.first)[rows] + PADDING_WORDS)),
    )


def _predict_scores(
    features: Features, weights: np.ndarray, bias: float, n_rows: int
) -> np.ndarray:
    margins = bias + np.bincount(
        features.rows, weights[features.columns] * features.values, n_rows
    )
    return 0.5 + 0.5 * np.tanh(margins / 2)
