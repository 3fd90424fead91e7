"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

A linear model cannot capture interactions between terms. Here each term also has a low-rank latent vector, and every
pair of terms in a text contributes the dot product of their vectors, so an insult and the mention of a group can
score higher together than separately.

Terms are hashed into 2**30 buckets, each with a weight and a latent vector. Nearly all of these stay zero and are not
stored: training uses an active set, and every term in the labelled texts is tested for inclusion. A term is added if
it is associated with toxicity on its own, or if the loss has a significant gradient with respect to its weight or
latent vector. The latter test picks up group names, which are equally common in non-toxic and toxic texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from carbontally.llm.fitting import SparseMatrix, descend, sample_labelled_docs, sigmoid
from carbontally.llm.runtime import to_list_array, per_text, to_struct_array
from carbontally.llm.words import TokenizedTexts, unique_counts, hash_strings, mix64
from carbontally.sources.scratch import stored_and_measured, working_steps

_TERM_BITS = 30
_STEM_LENGTHS = range(3, 8)
_MIN_EVIDENCE = 6.0
# Minimum score statistic (squared z-score) to add a term, and the number of random probes of its latent vector.
_MIN_SURPRISE = 25.0
_PROBES = 4
_CONVERGENCE_TOLERANCE = 0.005
_MAX_FITS = 4
_GRADIENT_UNIT = 2.0**-30
_STEPS = 200
_PART_ENTRIES = 250_000
_SUMS_AT_ONCE = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine in which ``terms[i]`` has two features: presence (``2 * i``) and density (``2 * i + 1``)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: SparseMatrix) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's log-odds and the per-factor sums used to compute pairwise interactions in linear time."""
        factor_sums = [features.times(factor) for factor in self.factors]
        interactions = sum(
            total**2 for total in factor_sums
        ) - features.squared().times((self.factors**2).sum(axis=0))
        return (
            self.bias + features.times(self.weights) + 0.5 * interactions,
            factor_sums,
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, terms, densities = _extract_hashed_terms(texts, self.terms)
        features = _build_feature_matrix(
            len(texts), rows, np.searchsorted(self.terms, terms), densities
        )
        return pa.array(sigmoid(self.logits(features)[0]), pa.float64())

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts score as having no known terms."""
        return per_text(self._score, "double", text)


def _extract_hashed_terms(
    texts: pa.Array, active_terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and density of each text's distinct terms, optionally limited to ``active_terms``.

    Density is the square root of a term's occurrences per hundred words, capped at 1. Each word also counts towards
    its stems (prefixes of three to seven characters), so the model generalizes across inflections in any language.
    """
    tokens = TokenizedTexts.terms(texts)
    word_lengths = pc.utf8_length(tokens.vocabulary).to_numpy()

    def build_keys(strings: pa.Array, min_length: int) -> np.ndarray:
        """Pack a (row, term) key for each word of at least ``min_length``, given each vocabulary entry's term."""
        encoded = strings.dictionary_encode()
        indices = encoded.indices.to_numpy()
        terms = (hash_strings(encoded.dictionary) >> np.uint64(64 - _TERM_BITS)).astype(
            np.int64
        )
        is_selected = word_lengths >= min_length
        if active_terms is not None:
            is_selected &= pc.is_in(pa.array(terms), pa.array(active_terms)).to_numpy(
                zero_copy_only=False
            )[indices]
        positions = np.flatnonzero(is_selected[tokens.codes])
        return (
            tokens.owners[positions] << _TERM_BITS
            | terms[indices[tokens.codes[positions]]]
        )

    stem_keys = [
        build_keys(pc.utf8_slice_codeunits(tokens.vocabulary, 0, size), size + 1)
        for size in _STEM_LENGTHS
    ]
    keys, counts = unique_counts(
        np.concatenate([build_keys(tokens.vocabulary, 1), *stem_keys])
    )
    rows = keys >> _TERM_BITS
    return (
        rows,
        keys & ((1 << _TERM_BITS) - 1),
        np.sqrt(np.minimum(100 * counts / tokens.counts[rows], 1)),
    )


def _build_term_lists(texts: pa.Array) -> pa.Array:
    rows, terms, densities = _extract_hashed_terms(texts)
    entries = to_struct_array(
        term=terms.astype(np.int32), density=densities.astype(np.float32)
    )
    return to_list_array(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _build_feature_matrix(
    n_rows: int, rows: np.ndarray, places: np.ndarray, densities: np.ndarray
) -> SparseMatrix:
    columns = np.concatenate([2 * places, 2 * places + 1])
    return SparseMatrix(
        n_rows,
        np.tile(rows, 2),
        columns,
        np.concatenate([np.ones(len(rows)), densities]),
    )


def _select_toxic_terms(entries: DataFrame, base_rate: float) -> np.ndarray:
    """Select the terms whose share of toxic texts exceeds the base rate, using a likelihood-ratio test.

    A text gets full weight if the term occurs at least once per hundred words and is down-weighted otherwise, because
    a long text contains almost any term once.
    """
    # Sum integer millionths so the result does not depend on task completion order.
    weight = (col("density") * col("density") * 1e6).cast("long")
    counts_df = entries.groupBy("term").agg(
        (F.sum(weight) / 1e6).alias("texts"),
        (F.sum(weight * col("label")) / 1e6).alias("toxic"),
    )
    text_count = col("texts")
    toxic_count = col("toxic")

    def deviance(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (text_count * expected_rate))
        ).otherwise(0)

    g_statistic = deviance(toxic_count, base_rate) + deviance(
        text_count - toxic_count, 1 - base_rate
    )
    return _collect_terms(
        counts_df.filter(
            (toxic_count > text_count * base_rate) & (g_statistic >= _MIN_EVIDENCE)
        )
    )


def _collect_terms(rows: DataFrame) -> np.ndarray:
    return np.sort(rows.select("term").toArrow()["term"].to_numpy()).astype(np.int64)


def _compute_score_statistics(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch sums of the loss gradients and their variances for each term not in the model.

    The first gradient is with respect to the term's weight. The gradient for its latent vector depends on the vectors
    of co-occurring terms, which are replaced by random signs. Half of the probes scale the signs by term weight, to
    find terms that interact with known insults. The rest ignore the weights, to find pairs in which neither term is
    predictive alone.
    """
    for batch in batches:
        terms, densities = (
            field.to_numpy() for field in batch["terms"].flatten().flatten()
        )
        rows = batch["terms"].value_parent_indices().to_numpy()
        is_active = np.isin(terms, model.terms)
        term_indices = np.searchsorted(model.terms, terms[is_active])
        scores = sigmoid(
            model.logits(
                _build_feature_matrix(
                    len(batch), rows[is_active], term_indices, densities[is_active]
                )
            )[0]
        )
        errors = scores - batch["label"].to_numpy()
        # Use the larger of the expected and observed variance so a few outliers cannot make a term significant.
        variances = np.maximum(scores * (1 - scores), errors**2)
        weights = np.zeros(len(terms))
        weights[is_active] = model.weights.reshape(-1, 2).sum(axis=1)[term_indices]

        candidates = np.flatnonzero(
            ~is_active & (np.abs(errors) > _CONVERGENCE_TOLERANCE)[rows]
        )
        unique_terms, codes = np.unique(terms[candidates], return_inverse=True)
        sign_bits = mix64(terms.astype(np.uint64))
        contexts = [1.0]
        for probe in range(2 * _PROBES):
            contributions = np.where(
                sign_bits >> np.uint64(probe) & np.uint64(1), 1, -1
            ) * (weights if probe % 2 else densities)
            contexts.append(
                np.bincount(rows, contributions)[rows[candidates]]
                - contributions[candidates]
            )
        sums = {"term": unique_terms}
        for i, context in enumerate(contexts):
            direction = densities[candidates] * context
            sums[f"slope{i}"] = np.bincount(
                codes, errors[rows[candidates]] * direction
            ).astype(np.float32)
            sums[f"variance{i}"] = np.bincount(
                codes, variances[rows[candidates]] * direction**2
            ).astype(np.float32)
        yield pa.record_batch(sums)


def _select_terms_to_add(sample: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Select the terms to add to the active set, using a score test."""
    column_pairs = [(f"slope{i}", f"variance{i}") for i in range(1 + 2 * _PROBES)]
    schema = ", ".join(
        ["term int", *(f"{name} float" for pair in column_pairs for name in pair)]
    )
    statistic = greatest(
        *[
            try_divide(F.sum(slope) ** 2, F.sum(variance))
            for slope, variance in column_pairs
        ]
    )
    stats_df = (
        sample.mapInArrow(partial(_compute_score_statistics, model), schema)
        .groupBy("term")
        .agg(statistic.alias("surprise"))
    )
    return _collect_terms(stats_df.filter(col("surprise") >= _MIN_SURPRISE))


def _with_active_terms(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each document's term list to ``terms``, keeping exactly one row per document."""
    for batch in batches:
        entries = batch["terms"].flatten()
        rows = batch["terms"].value_parent_indices().to_numpy()
        is_active = np.isin(entries.field("term").to_numpy(), terms)
        active = to_list_array(
            entries.filter(is_active),
            np.searchsorted(rows[is_active], np.arange(len(batch) + 1)),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], "terms": active}
        )


def _build_training_examples(
    terms: np.ndarray, found: pa.Table
) -> tuple[SparseMatrix, np.ndarray]:
    """Build the feature matrix and labels from a table with one list of active terms per document."""
    found = found.sort_by("doc_id")
    term_lists = found["terms"].combine_chunks()
    active, densities = (field.to_numpy() for field in term_lists.flatten().flatten())
    rows = term_lists.value_parent_indices().to_numpy()
    return (
        _build_feature_matrix(
            len(found), rows, np.searchsorted(terms, active), densities
        ),
        found["label"].to_numpy(),
    )


def _loss_gradient(
    model: ToxicityModel, features: SparseMatrix, labels: np.ndarray
) -> np.ndarray:
    """Compute the log loss gradient over these rows with respect to the bias, weights and factors."""
    n_features = len(model.weights)
    logits, factor_sums = model.logits(features)
    errors = sigmoid(logits) - labels
    self_interaction = features.squared().transposed_times(errors, n_features)
    factor_gradients = [
        features.transposed_times(errors * total, n_features)
        - self_interaction * factor
        for total, factor in zip(factor_sums, model.factors)
    ]
    return np.concatenate(
        [
            [errors.sum()],
            features.transposed_times(errors, n_features),
            *factor_gradients,
        ]
    )


@contextmanager
def _distributed_gradient(
    terms: np.ndarray, found: DataFrame, n_parts: int
) -> Iterator[Callable[[ToxicityModel], np.ndarray]]:
    """Yield a function that computes :func:`_loss_gradient` over ``n_parts`` shards cached on the executors."""

    def serialize_shard(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": rows["part"][:1],
                "examples": [pickle.dumps(_build_training_examples(terms, rows))],
            }
        )

    shards_rdd = (
        found.withColumn("part", pmod(xxhash64("doc_id"), lit(n_parts)))
        .groupBy("part")
        .applyInArrow(serialize_shard, "part bigint, examples binary")
        .repartition(min(n_parts, found.sparkSession.sparkContext.defaultParallelism))
        .rdd.map(lambda row: pickle.loads(row["examples"]))
        .cache()
    )

    def compute_gradient(model: ToxicityModel) -> np.ndarray:
        # Use fixed-point integers so the sum does not depend on reduction order.
        gradients_rdd = shards_rdd.map(
            lambda shard: np.rint(
                _loss_gradient(model, *shard) / _GRADIENT_UNIT
            ).astype(np.int64)
        )
        return (
            gradients_rdd.treeReduce
            if shards_rdd.getNumPartitions() > _SUMS_AT_ONCE
            else gradients_rdd.reduce
        )(add) * _GRADIENT_UNIT

    try:
        yield compute_gradient
    finally:
        shards_rdd.unpersist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 40_000,
    max_entries: int = 1_000_000,
    rank: int = 4,
) -> ToxicityModel:
    """Train a model on the documents whose ``label`` in ``labels`` is 0 or 1, ignoring null and other labels.

    Spark tests every term in a sample of at most ``max_rows`` documents, with no limit on how many are selected. The
    model is refitted up to three times, until no new terms are added. Training runs on the driver if the model's terms
    occur at most ``max_entries`` times; otherwise the same gradients are aggregated on the executors. ``rank`` is the
    latent dimension, and 0 gives a linear model. If there are no labels, every text scores 0.1.
    """
    sample = sample_labelled_docs(
        docs, labels.filter(col(label).cast("int").isin(0, 1)), label, max_rows
    )
    terms_col = per_text(
        _build_term_lists, "array<struct<term: int, density: float>>"
    ).alias("terms")
    with working_steps():
        sample, metrics = stored_and_measured(
            sample.select("doc_id", "label", terms_col),
            texts=count("*"),
            toxic=count_if(col("label") == 1),
        )
        base_rate = (metrics["toxic"] + 0.1) / (metrics["texts"] + 1)
        fit = partial(
            _fit_terms, sample, np.log(base_rate / (1 - base_rate)), rank, max_entries
        )
        model = fit(
            _select_toxic_terms(sample.select("label", inline("terms")), base_rate)
        )
        for _ in range(_MAX_FITS - 1):
            new_terms = _select_terms_to_add(sample, model)
            if not len(new_terms):
                break
            model = fit(np.union1d(model.terms, new_terms))
        return model


def _fit_terms(
    sample: DataFrame, bias: float, rank: int, max_entries: int, terms: np.ndarray
) -> ToxicityModel:
    filtered_df = sample.mapInArrow(partial(_with_active_terms, terms), sample.schema)
    training_df, metrics = stored_and_measured(
        filtered_df, entries=coalesce(F.sum(F.size("terms")), lit(0))
    )
    if metrics["entries"] <= max_entries:
        examples = _build_training_examples(terms, training_df.toArrow())
        return _fit(terms, lambda model: _loss_gradient(model, *examples), bias, rank)
    with _distributed_gradient(
        terms, training_df, max(2, -(-metrics["entries"] // _PART_ENTRIES))
    ) as loss_gradient:
        return _fit(terms, loss_gradient, bias, rank)


def _fit(
    terms: np.ndarray,
    loss_gradient: Callable[[ToxicityModel], np.ndarray],
    bias: float,
    rank: int,
) -> ToxicityModel:
    """Minimize the log loss, with regularization so that long non-toxic texts do not accumulate noise."""
    n_features = 2 * len(terms)

    def unpack_model(params: np.ndarray) -> ToxicityModel:
        return ToxicityModel(
            terms,
            params[0],
            params[1 : 1 + n_features],
            params[1 + n_features :].reshape(rank, n_features),
        )

    def compute_gradient(params: np.ndarray, _: int) -> np.ndarray:
        return loss_gradient(unpack_model(params)) + per_param_group(0, 0, 1) * params

    def per_param_group(
        bias_value: float, weight_value: float, factor_value: float
    ) -> np.ndarray:
        return np.repeat(
            [bias_value, weight_value, factor_value], [1, n_features, rank * n_features]
        )

    initial_params = per_param_group(bias, 0, 0) + per_param_group(
        0, 0, 0.02
    ) * np.random.default_rng(0).normal(size=1 + (rank + 1) * n_features)
    return unpack_model(
        descend(
            compute_gradient,
            initial_params,
            _STEPS,
            per_param_group(0.1, 0.3, 0.03),
            per_param_group(0, 0.15, 0),
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, including those with duplicate or null ids.

    ``predicted`` is 1 if the score is at least ``threshold``.
    """
    scored_df = docs.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
