"""Shared classifier training utilities: bounded sampling of labelled texts, sparse features and an optimizer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null ids and labels are dropped. Duplicate ids resolve to the maximum label and the maximum text.
    Only the sampled labels are broadcast, so unsampled text is never shuffled.
    """
    sampled_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )

    def squared(self) -> SparseMatrix:
        return SparseMatrix(self.height, self.rows, self.columns, self.values**2)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def descend(
    gradient_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    learning_rate: np.ndarray | float,
    l1_penalty: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimize an L1-regularized loss using proximal Adam with linear learning rate decay.

    ``gradient_fn`` receives the parameters and the step number, which it can use to select a mini-batch.
    """
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params, step)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        step_size = (
            learning_rate
            * (1 - 0.95 * step / n_steps)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-3)
        )
        params -= step_size * first_moment / (1 - 0.9**step)
        params = np.sign(params) * np.maximum(
            np.abs(params) - step_size * l1_penalty, 0
        )
    return params
