"""Grade texts by ordinal regression with a cumulative logit link (McCullagh, 1980).

One weight vector over hashed text features gives each text a latent score, and ordered thresholds map the score
to grades: ``P(grade >= k) = sigmoid(score - threshold[k])``. The tail probabilities are therefore monotonic in ``k``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, tanh, xxhash64

from carbontally.llm.fitting import SparseMatrix, descend, sample_labelled_docs, sigmoid
from carbontally.llm.runtime import (
    to_list_array,
    per_text,
    to_struct_array,
    texts_to_bytes,
    texts_from_bytes,
)
from carbontally.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    unique_counts,
    hash_strings,
    run_start_mask,
    translate_bytes,
)

_WORD_BUCKETS = 1 << 12
_SHAPE_BUCKETS = 1 << 9
_NUM_FEATURES = _WORD_BUCKETS + _SHAPE_BUCKETS + 2
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_STEPS = 300
_BATCH_ROWS = 1000


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Return the shape of each word, e.g. ``Paris,`` becomes ``Aa,`` and ``WIN!!!`` becomes ``A!``."""
    data, offsets = texts_to_bytes(translate_bytes(vocabulary, _SHAPE_TRANSLATION))
    is_run_start = run_start_mask(data)
    is_run_start[offsets[:-1][np.diff(offsets) > 0]] = True
    return texts_from_bytes(
        data[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    )


def _extract_features(texts: pa.Array) -> SparseMatrix:
    """Return each text's square-rooted relative frequencies of word buckets, shape buckets and two repetition types."""
    words = TokenizedTexts.split(texts)
    shapes = _word_shapes(words.vocabulary).dictionary_encode()
    shape_buckets = (hash_strings(shapes.dictionary) % _SHAPE_BUCKETS).astype(np.int64)[
        shapes.indices.to_numpy()
    ]
    word_buckets = (words.vocabulary_hashes % _WORD_BUCKETS).astype(np.int64)
    row_offsets = words.owners * _NUM_FEATURES
    feature_keys = [
        row_offsets + word_buckets[words.codes],
        row_offsets + shape_buckets[words.codes] + _WORD_BUCKETS,
        row_offsets[words.echoes()] + _NUM_FEATURES - 2,
        row_offsets[words.repeated(4)] + _NUM_FEATURES - 1,
    ]
    keys, counts = unique_counts(np.concatenate(feature_keys))
    rows = keys // _NUM_FEATURES
    return SparseMatrix(
        len(texts), rows, keys % _NUM_FEATURES, np.sqrt(counts / words.counts[rows])
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    entries = to_struct_array(
        column=features.columns.astype(np.int16),
        value=features.values.astype(np.float32),
    )
    return to_list_array(
        entries, np.searchsorted(features.rows, np.arange(len(texts) + 1))
    )


@dataclass(frozen=True)
class GradeModel:
    """An ordinal regression model in which ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def _position(self, texts: pa.Array) -> pa.Array:
        return pa.array(_extract_features(texts).times(self.weights), pa.float64())

    def position(self, text: Column | str = "text") -> Column:
        """Return the latent quality score of the full text (higher is better), or 0 for a null or empty text."""
        return per_text(self._position, "double", text)

    def tail(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher, or 1 if the model was fitted without ratings."""
        if not self.grades or grade <= self.grades[0]:
            return lit(1.0)
        if grade > self.grades[-1]:
            return lit(0.0)
        threshold = self.thresholds[int(np.searchsorted(self.grades, grade)) - 1]
        return 0.5 + 0.5 * tanh(0.5 * (score - threshold))

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null if the model was fitted without ratings."""
        increments = [
            (high - low) * self.tail(score, high)
            for low, high in zip(self.grades, self.grades[1:])
        ]
        return sum(
            increments, lit(self.grades[0] if self.grades else None).cast("double")
        )


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    rating_col: str = "quality",
    max_rows: int = 20_000,
) -> GradeModel:
    """Fit a model to integer ratings, where higher is better. Null ratings are ignored.

    Features for a sample of at most ``max_rows`` documents, up to a few thousand per document, are collected
    to the driver. The model's grades are the distinct ratings in that sample.
    """
    features_col = per_text(
        _extract_feature_lists, "array<struct<column: smallint, value: float>>"
    )
    sample = sample_labelled_docs(docs, ratings, rating_col, max_rows)
    sample = sample.select(
        xxhash64("doc_id").alias("order"), "label", features_col.alias("features")
    )
    sample = sample.toArrow().sort_by("order")
    grades, grade_indices = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(tuple(grades.tolist()), (), np.zeros(_NUM_FEATURES))

    batches = []
    for batch_indices in np.array_split(
        np.arange(len(grade_indices)), -(-len(grade_indices) // _BATCH_ROWS)
    ):
        feature_lists = sample["features"].take(batch_indices).combine_chunks()
        columns, values = (
            field.to_numpy() for field in feature_lists.flatten().flatten()
        )
        features = SparseMatrix(
            len(batch_indices),
            feature_lists.value_parent_indices().to_numpy(),
            columns,
            values,
        )
        batches.append((features, grade_indices[batch_indices]))
    params = _fit(batches, np.bincount(grade_indices))
    return GradeModel(
        tuple(grades.tolist()),
        tuple(_decode_thresholds(params).tolist()),
        params[:_NUM_FEATURES],
    )


def _decode_thresholds(params: np.ndarray) -> np.ndarray:
    """Decode the thresholds, stored after the weights as the first threshold and log gaps to keep them ordered."""
    return np.cumsum([params[_NUM_FEATURES], *np.exp(params[_NUM_FEATURES + 1 :])])


def _loss_gradient(
    params: np.ndarray, features: SparseMatrix, grade_indices: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood for rows labelled with ``grade_indices``."""
    cutpoints = np.array([-np.inf, *_decode_thresholds(params), np.inf])
    scores = features.times(params[:_NUM_FEATURES])
    upper = sigmoid(cutpoints[grade_indices + 1] - scores)
    lower = sigmoid(cutpoints[grade_indices] - scores)
    likelihood = np.maximum(upper - lower, 1e-12)
    cutpoint_grad = np.bincount(
        grade_indices, lower * (1 - lower) / likelihood, len(cutpoints)
    )
    cutpoint_grad -= np.bincount(
        grade_indices + 1, upper * (1 - upper) / likelihood, len(cutpoints)
    )
    gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * [
        1,
        *np.exp(params[_NUM_FEATURES + 1 :]),
    ]
    return np.concatenate(
        [features.transposed_times(1 - upper - lower, _NUM_FEATURES), gap_grad]
    )


def _fit(
    batches: list[tuple[SparseMatrix, np.ndarray]], grade_counts: np.ndarray
) -> np.ndarray:
    # Words far outnumber shapes, so word weights get stronger L2 regularization.
    l2_penalty = np.repeat(
        [0.5, 0.02, 0],
        [_WORD_BUCKETS, _NUM_FEATURES - _WORD_BUCKETS, len(grade_counts) - 1],
    ) / len(batches)

    def compute_gradient(params: np.ndarray, step: int) -> np.ndarray:
        return (
            _loss_gradient(params, *batches[step % len(batches)]) + l2_penalty * params
        )

    cumulative_probs = np.cumsum(grade_counts)[:-1] / grade_counts.sum()
    marginal_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(_NUM_FEATURES), marginal_logits[:1], np.log(np.diff(marginal_logits))]
    )
    learning_rates = np.repeat(
        [0.05, 0.3, 0.05],
        [_WORD_BUCKETS, _NUM_FEATURES - _WORD_BUCKETS, len(marginal_logits)],
    )
    return descend(compute_gradient, initial_params, _STEPS, learning_rates)


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` per row, including duplicate or null ids.

    ``kept`` is true if the probability of ``min_grade`` or higher is at least ``min_probability``.
    """
    score = col("position")
    return docs.select("doc_id", model.position().alias("position")).select(
        "doc_id",
        model.expected_grade(score).alias("expected_grade"),
        model.tail(score, min_grade).alias("tail_probability"),
        (model.tail(score, min_grade) >= min_probability).alias("kept"),
    )


def filter_by_grade(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`grade_documents` would mark as ``kept``, unchanged."""
    return docs.filter(model.tail(model.position(), min_grade) >= min_probability)
