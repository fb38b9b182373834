"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

P(grade <= g) = sigmoid(threshold[g] - dot(weights, features)). All thresholds share one weight
vector, so the grades stay ordered for any input. The features are sparse, with two per word and per
word stem: a binary presence indicator, so that a single slur counts in a text of any length, and a
length-normalised term frequency, which separates abuse from incidental use of an ambiguous word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    explode,
    lit,
    try_divide,
    var_pop,
    xxhash64,
)

from skyledger.llm.arrays import expand_ranges, segment_ids
from skyledger.llm.batches import to_list_array, chunk_texts
from skyledger.llm.frames import (
    sample_per_class,
    checkpoint_lookup,
    checkpoint_narrow,
    text_bytes,
)
from skyledger.llm.words import PUNCTUATION_TABLE, split_words
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import release

# Stem length varies by word, so prefixes of each of these lengths are used as candidate stems.
STEM_BYTES = (4, 6, 8)
BYTES_AT_ONCE = 2**19
TRAINING_STEPS = 400
# Chi-square critical value at p = 0.001.
MIN_TREND_STATISTIC = 10.8
# Term counts are normalised by the square root of text length, with a factor of 1 at this length.
REFERENCE_WORD_COUNT = 300

_TERM_FREQUENCIES_SCHEMA = "array<struct<term: int, rate: float>>"


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: the grades, the thresholds between them, and two weights per hashed term."""

    grades: Sequence[int]
    thresholds: np.ndarray
    features: pd.Index
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `grade_probabilities`, `severity` (the expected grade) and `grade` (the median).

        A null or empty text has no features, so its prediction depends only on the thresholds. Ties
        resolve to the lower grade. Each row is scored independently, using only its text.
        """

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            rows, columns, values = _to_coo_matrix(
                _compute_term_frequencies(texts, self.features)
            )
            scores = np.bincount(rows, self.weights[columns] * values, len(texts))
            probs = np.diff(
                _sigmoid(_pad_thresholds(self.thresholds) - scores[:, None]), axis=1
            )
            return to_list_array(probs.ravel(), np.full(len(texts), len(self.grades)))

        prob_cols = [col("grade_probabilities")[i] for i in range(len(self.grades))]
        median_index = sum(
            ((sum(prob_cols[:i]) < 0.5).cast("int") for i in range(1, len(prob_cols))),
            lit(0),
        )
        output_cols = {
            "severity": sum(
                prob * grade for prob, grade in zip(prob_cols, self.grades)
            ),
            "grade": lit(list(self.grades))[median_index],
        }
        probabilities = arrow_udf(predict_probabilities, "array<double>")(text_bytes())
        return docs.withColumn("grade_probabilities", probabilities).withColumns(
            output_cols
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_grade: int = 10_000,
    l1_penalty: float = 0.5,
) -> SeverityModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, integer `grade`).

    Training uses a stratified sample of about `rows_per_grade` labels per grade, reweighted to the
    original class distribution. Spark selects every term with a statistically significant trend
    across grades and vectorises the sample. The weights are then fitted on the driver with L1
    regularisation (`l1_penalty`); the sample size bounds the size of the feature matrix.

    Labels that contain a null or have no matching document are ignored. Examples are deduplicated
    by text and grade. With a single grade the model always predicts it; with none, it predicts 0.
    """
    grade_labels = labels.select("doc_id", col("grade").cast("int").alias("grade"))
    sample = checkpoint_lookup(
        sample_per_class(grade_labels, "grade", "doc_id", rows_per_grade)
    )
    train_df = lookup_join(
        docs.select("doc_id", text_bytes().alias("text")), sample, ["doc_id"]
    )
    train_df = checkpoint_narrow(train_df.drop("doc_id").distinct())
    features = _select_significant_features(train_df)
    term_freqs = arrow_udf(
        lambda column: _compute_term_frequencies(column, features),
        _TERM_FREQUENCIES_SCHEMA,
    )("text").alias("rates")
    examples = train_df.select(
        "grade", "share", xxhash64("text", "grade").alias("order"), term_freqs
    )
    examples = examples.toArrow().sort_by("order")
    release(train_df)

    grades, grade_indices = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            grades.tolist() or [0], np.empty(0), features[:0], np.empty(0)
        )
    coo_matrix = _to_coo_matrix(examples["rates"].combine_chunks())
    sample_weights = 1 / examples["share"].to_numpy()
    weights, thresholds = _maximise_likelihood(
        coo_matrix,
        2 * len(features),
        grade_indices,
        sample_weights / sample_weights.min(),
        l1_penalty,
    )
    is_nonzero = weights.reshape(-1, 2).any(axis=1)
    return SeverityModel(
        grades.tolist(), thresholds, features[is_nonzero], weights[is_nonzero.repeat(2)]
    )


def _select_significant_features(texts: DataFrame) -> pd.Index:
    """Return features with a significant Cochran-Armitage trend across grades, strongest first."""
    n_docs, mean, variance = texts.agg(
        count("*"), avg("grade"), var_pop("grade")
    ).first()
    if not variance:
        return pd.Index([], dtype=np.int64)
    feature = explode(arrow_udf(_distinct_features, "array<long>")("text")).alias(
        "feature"
    )
    doc_freq = count("*")
    trend = try_divide(
        F.sum(col("grade") - mean) ** 2, doc_freq * (1 - doc_freq / n_docs)
    )
    significant_df = (
        texts.select("grade", feature)
        .groupBy("feature")
        .agg(doc_freq.alias("holders"), F.round(trend / variance, 6).alias("trend"))
        .where((col("holders") > 1) & (col("trend") >= MIN_TREND_STATISTIC))
    )
    ranked = significant_df.toArrow().sort_by(
        [("trend", "descending"), ("feature", "ascending")]
    )
    return pd.Index(ranked["feature"].to_numpy())


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text."""
    lowercased = [
        text.decode(errors="replace").lower().encode() for text in texts.to_pylist()
    ]
    words = split_words(pa.array(lowercased, pa.binary()), PUNCTUATION_TABLE)
    rows = [segment_ids(words.per_text)]
    hashes = [words.hashes()]
    for length in STEM_BYTES:
        long_enough = words.sizes >= length
        rows.append(rows[0][long_enough])
        hashes.append(~words.hashes(length)[long_enough])
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64), words.per_text


def _count_occurrences(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _distinct_features(texts: pa.Array) -> pa.Array:
    arrays = []
    for chunk in chunk_texts(texts, BYTES_AT_ONCE):
        rows, hashes, _ = _extract_features(chunk)
        codes, unique_hashes = pd.factorize(hashes)
        rows, codes, _ = _count_occurrences(rows, codes)
        arrays.append(
            to_list_array(unique_hashes[codes], np.bincount(rows, minlength=len(chunk)))
        )
    return pa.concat_arrays(arrays)


def _compute_term_frequencies(texts: pa.Array, features: pd.Index) -> pa.Array:
    """Return the index and length-normalised frequency of each of `features` found in each text."""
    arrays = []
    for chunk in chunk_texts(texts, BYTES_AT_ONCE):
        rows, hashes, word_counts = _extract_features(chunk)
        terms = features.get_indexer(hashes)
        rows, terms, counts = _count_occurrences(rows[terms >= 0], terms[terms >= 0])
        term_freqs = (
            counts * np.sqrt(REFERENCE_WORD_COUNT / word_counts[rows])
        ).astype(np.float32)
        entries = pa.StructArray.from_arrays(
            [terms.astype(np.int32), term_freqs], ["term", "rate"]
        )
        arrays.append(to_list_array(entries, np.bincount(rows, minlength=len(chunk))))
    return pa.concat_arrays(arrays)


def _to_coo_matrix(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix in COO format (rows, columns, values), with two columns per term."""
    terms, term_freqs = (field.to_numpy() for field in lists.flatten().flatten())
    values = np.column_stack([np.ones_like(term_freqs), term_freqs]).ravel()
    rows = segment_ids(2 * lists.value_lengths().to_numpy())
    return rows, expand_ranges(2 * terms, np.full(len(terms), 2)), values


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _maximise_likelihood(
    coo_matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_weights: int,
    grade_indices: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds with Adam, applying L1 soft-thresholding after each step.

    The thresholds are parameterised as the first threshold and the logarithms of the gaps, which
    keeps them ordered.
    """
    rows, columns, values = coo_matrix

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.concatenate(
                [params[n_weights : n_weights + 1], np.exp(params[n_weights + 1 :])]
            )
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(rows, params[columns] * values, len(grade_indices))
        bounds = _pad_thresholds(get_thresholds(params))
        lower = _sigmoid(bounds[grade_indices] - scores)
        upper = _sigmoid(bounds[grade_indices + 1] - scores)
        weighted_inv_prob = sample_weights / np.maximum(upper - lower, 1e-12)
        threshold_grad = (
            np.bincount(grade_indices, weighted_inv_prob * lower * (1 - lower))[1:]
            - np.bincount(grade_indices, weighted_inv_prob * upper * (1 - upper))[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] *= np.exp(params[n_weights + 1 :])
        weight_grad = np.bincount(
            columns, (sample_weights * (1 - lower - upper))[rows] * values, n_weights
        )
        return np.concatenate([weight_grad, gap_grad])

    params = np.zeros(n_weights + grade_indices.max())
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        grad = compute_gradient(params)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        step_size = (
            0.3
            * (1 - step / (TRAINING_STEPS + 1))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.1)
        )
        params -= step_size * first_moment
        magnitudes = np.maximum(
            np.abs(params[:n_weights]) - l1_penalty * step_size[:n_weights], 0
        )
        params[:n_weights] = np.sign(params[:n_weights]) * magnitudes
    return params[:n_weights], get_thresholds(params)
