"""Tests for the toxicity and quality classifiers on held-out data, using placeholder insults and group names."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations
from statistics import correlation, fmean

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col

from carbontally.llm import quality_classifier, queries, toxicity
from carbontally.llm.fitting import SparseMatrix, sample_labelled_docs
from carbontally.llm.quality_classifier import (
    GradeModel,
    fit_grade_model,
    grade_documents,
    filter_by_grade,
)
from carbontally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import collect_sorted_tuples

INSULTS = ["grub", "blort", "snik"]
GROUPS = ["elves", "orcs", "imps"]


def create_labels_df(spark, rows, label_col):
    return spark.createDataFrame(list(rows), f"doc_id bigint, {label_col} int")


def test_factorized_logits_match_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    model = ToxicityModel(
        np.arange(3), 0.3, rng.normal(size=6), rng.normal(size=(4, 6))
    )
    columns = np.array([0, 2, 3, 5])
    values = rng.random(4)
    entries = list(zip(columns, values))
    pair_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    logits, _ = model.logits(SparseMatrix(2, np.zeros(4, int), columns, values))
    assert logits == pytest.approx(
        [0.3 + model.weights[columns] @ values + pair_sum, 0.3]
    )


def generate_sparse_rows(rng, num_rows, num_columns):
    rows, columns = np.nonzero(rng.random((num_rows, num_columns)) < 0.6)
    return SparseMatrix(num_rows, rows, columns, rng.random(len(rows)))


def compute_numerical_gradient(loss, params, indices):
    steps = (1e-6 * (np.arange(len(params)) == index) for index in indices)
    return [(loss(params + step) - loss(params - step)) / 2e-6 for step in steps]


def test_toxicity_gradient_matches_numerical_gradient():
    rng = np.random.default_rng(2)
    features = generate_sparse_rows(rng, 9, 6)
    labels = rng.integers(0, 2, 9)
    params = rng.normal(size=19) / 2

    def build_model(params):
        return ToxicityModel(
            np.arange(3), params[0], params[1:7], params[7:].reshape(2, 6)
        )

    def loss(params):
        return np.logaddexp(
            0, build_model(params).logits(features)[0] * (1 - 2 * labels)
        ).sum()

    gradient = toxicity._loss_gradient(build_model(params), features, labels)
    assert gradient == pytest.approx(
        compute_numerical_gradient(loss, params, range(19)), abs=1e-6
    )


def test_grade_gradient_matches_numerical_gradient():
    rng = np.random.default_rng(3)
    num_features = quality_classifier._NUM_FEATURES
    features = generate_sparse_rows(rng, 12, 5)
    ranks = np.arange(12) % 4
    params = rng.normal(size=num_features + 3) / 2

    def loss(params):
        thresholds = np.array(
            [
                -np.inf,
                *np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])]),
                np.inf,
            ]
        )
        cumulative_probs = 1 / (
            1 + np.exp(features.times(params)[:, None] - thresholds)
        )
        return -np.log(np.diff(cumulative_probs)[np.arange(12), ranks]).sum()

    indices = [*range(5), *range(num_features, num_features + 3)]
    gradient = quality_classifier._loss_gradient(params, features, ranks)[indices]
    assert gradient == pytest.approx(
        compute_numerical_gradient(loss, params, indices), abs=1e-6
    )


def test_toxicity_scores_match_reference_and_threshold_is_inclusive(spark):
    def compute_term_densities(text):
        tokens = re.findall("[a-z]+", text.lower())
        stems = [
            word[:size] for word in tokens for size in range(3, 8) if len(word) > size
        ]
        counts = Counter(
            xxhash.xxh3_64_intdigest(term) >> 34 for term in tokens + stems
        )
        return {
            term: math.sqrt(min(100 * count / len(tokens), 1))
            for term, count in counts.items()
        }

    rng = np.random.default_rng(4)
    texts = ["", "Grub, grub!", generate_text(12, 1), f"{generate_text(400, 1)} GRUBBY"]
    vocab = sorted(compute_term_densities(f"grub {generate_text(8, 1)}"))
    model = ToxicityModel(
        np.array(vocab),
        0.0,
        *(rng.normal(size=(*rank, 2 * len(vocab))) / 9 for rank in [(), (2,)]),
    )
    actual = collect_sorted_tuples(
        score_toxicity(documents(spark, enumerate(texts)), model, threshold=0.5)
    )
    for text, (_, score, _) in zip(texts, actual):
        densities = {
            vocab.index(term): density
            for term, density in compute_term_densities(text).items()
            if term in vocab
        }
        entries = [
            entry
            for index, density in densities.items()
            for entry in [(2 * index, 1), (2 * index + 1, density)]
        ]
        pair_sum = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert score == pytest.approx(
            1
            / (1 + math.exp(-pair_sum - sum(model.weights[i] * x for i, x in entries)))
        )
    assert actual[0] == (0, 0.5, 1)


def test_grades_match_reference_and_threshold_is_inclusive(spark):
    weights = np.random.default_rng(5).normal(size=quality_classifier._NUM_FEATURES)
    shapes = {"Paris,": "Aa,", "WIN!!!": "A!", "é12": "a0", "so": "a"}
    tokens = "Paris, WIN!!! é12 so so Paris, WIN!!! é12 so".split()
    counts = Counter(xxhash.xxh3_64_intdigest(word) % 4096 for word in tokens)
    counts += Counter(
        4096 + xxhash.xxh3_64_intdigest(shapes[word]) % 512 for word in tokens
    )
    # Repetition features: one word repeats the previous word, and eight belong to a repeated 4-gram.
    latent_score = sum(
        weights[index] * math.sqrt(count / 9)
        for index, count in [*counts.items(), (-2, 1), (-1, 8)]
    )
    tail_probs = [
        1 / (1 + math.exp(threshold - latent_score)) for threshold in (0.0, 1.5)
    ]
    docs = documents(spark, enumerate([" ".join(tokens), ""]))
    graded_row, tied_row = collect_sorted_tuples(
        grade_documents(docs, GradeModel((1, 2, 5), (0.0, 1.5), weights), min_grade=2)
    )
    assert graded_row[1:3] == pytest.approx(
        (1 + tail_probs[0] + 3 * tail_probs[1], tail_probs[0])
    ) and tied_row[2:] == (0.5, True)


@pytest.mark.parametrize(
    "kinds",
    [
        # The group name appears in half of the toxic texts and half of the clean ones.
        [
            ("grub elves", 1),
            ("blort", 1),
            ("grub", 0),
            ("elves", 0),
            ("elves", 0),
            ("", 0),
        ],
        # No single word is more frequent in toxic texts than in clean ones.
        [("grub elves", 1), ("snik orcs", 1), ("grub orcs", 0), ("snik elves", 0)],
    ],
    ids=["neutral_group", "all_neutral"],
)
def test_learns_latent_factors_for_term_with_no_marginal_signal(spark, kinds):
    labels = [(doc_id, kinds[doc_id % len(kinds)][1]) for doc_id in range(6600)]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(20, doc_id)} {kinds[doc_id % len(kinds)][0]}")
            for doc_id, _ in labels
        ],
    )
    model = fit_toxicity(docs, create_labels_df(spark, labels[:6000], "toxic"))
    term_index = model.terms.tolist().index(xxhash.xxh3_64_intdigest("elves") >> 34)
    assert np.abs(model.factors[:, 2 * term_index]).max() > 0.05
    predictions = collect_sorted_tuples(
        score_toxicity(docs.filter("doc_id >= 6000"), model), "doc_id", "predicted"
    )
    assert (
        fmean(
            actual == expected for actual, expected in zip(predictions, labels[6000:])
        )
        > 0.99
    )


def test_learns_term_interactions_that_linear_model_cannot(spark):
    """Each insult is toxic only when it co-occurs with its target group."""
    rng, rows, labels = random.Random(3), [], {}
    for doc_id in range(3000):
        insult, group = rng.randrange(3), rng.randrange(3)
        has_pair = doc_id % 2 == 0
        rows.append(
            (
                doc_id,
                (
                    f"{generate_text(15, doc_id)} {INSULTS[insult]} {GROUPS[group]}"
                    if has_pair
                    else generate_text(17, doc_id)
                ),
            )
        )
        labels[doc_id] = int(has_pair and insult == group)
    docs = documents(spark, rows)
    train_labels_df = create_labels_df(spark, list(labels.items())[:2400], "toxic")

    def compute_accuracy(rank):
        scores_df = score_toxicity(
            docs.filter("doc_id >= 2400 AND doc_id % 2 = 0"),
            fit_toxicity(docs, train_labels_df, rank=rank),
        )
        return fmean(
            labels[doc_id] == predicted
            for doc_id, predicted in collect_sorted_tuples(
                scores_df, "doc_id", "predicted"
            )
        )

    assert compute_accuracy(4) > 0.97 and compute_accuracy(0) < 0.75


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_docs(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labelled_predictions = collect_sorted_tuples(
        scores_df.filter("held_out").join(
            queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
        ),
        "toxic",
        "predicted",
    )
    assert fmean(predicted for toxic, predicted in labelled_predictions if toxic) > 0.85
    assert (
        fmean(predicted for toxic, predicted in labelled_predictions if not toxic)
        < 0.01
    )


def test_generalizes_to_unseen_inflections_from_few_labels(spark):
    """Each insult is a three- or seven-letter stem with a unique suffix."""

    def generate_insults(doc_id):
        stem = ("zzq", "bagrumb")[doc_id % 20 // 10]
        return " ".join(f"{stem}{doc_id}n{i}" for i in range(3))

    rows = [
        (
            doc_id,
            f"{generate_text(150, doc_id)} {'' if doc_id % 10 else generate_insults(doc_id)}",
        )
        for doc_id in range(300)
    ]
    docs = documents(spark, rows)
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)]
    scores_df = score_toxicity(
        docs.filter("doc_id >= 100"),
        fit_toxicity(docs, create_labels_df(spark, labels[:100], "toxic")),
    )
    assert collect_sorted_tuples(scores_df, "doc_id", "predicted") == labels[100:]


def test_rare_term_keeps_its_weight_when_max_entries_is_exceeded(spark):
    insults = {doc_id: "grub" for doc_id in range(0, 400, 4)} | {
        doc_id: "snik" for doc_id in range(1, 400, 40)
    }
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(20, doc_id)} {insults.get(doc_id, '')}")
            for doc_id in range(400)
        ],
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id in insults)) for doc_id in range(400)], "toxic"
    )
    distributed_model = fit_toxicity(docs, labels_df, max_entries=200)
    local_model = fit_toxicity(docs, labels_df)
    assert distributed_model.terms.tolist() == local_model.terms.tolist()
    assert distributed_model.weights == pytest.approx(local_model.weights, abs=1e-4)
    assert distributed_model.factors == pytest.approx(local_model.factors, abs=1e-4)
    unseen_docs = documents(
        spark, [(0, generate_text(20, "new")), (1, f"{generate_text(20, 'new')} snik")]
    )
    assert collect_sorted_tuples(
        score_toxicity(unseen_docs, distributed_model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


@pytest.mark.parametrize("max_entries", [1_000_000, 200], ids=["collected", "summed"])
def test_fit_materializes_one_row_per_document_regardless_of_active_terms(
    spark, monkeypatch, max_entries
):
    toxic_text = " ".join(f"x{i}" for i in range(30))
    materialize = toxicity.stored_and_measured
    calls = []

    def materialize_spy(df, **metrics):
        materialized_df, observed_metrics = materialize(df, **metrics)
        calls.append((materialized_df.count(), observed_metrics.get("entries")))
        return materialized_df, observed_metrics

    monkeypatch.setattr(toxicity, "stored_and_measured", materialize_spy)
    monkeypatch.setattr(toxicity, "_STEPS", 30)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    docs = documents(
        spark,
        [
            (doc_id, toxic_text if toxic else [None, "calm"][doc_id % 2])
            for doc_id, toxic in labels
        ],
    )
    model = fit_toxicity(
        docs, create_labels_df(spark, labels, "toxic"), max_entries=max_entries
    )
    assert calls[1] == (200, 50 * 30) and {row_count for row_count, _ in calls} == {200}
    assert (
        collect_sorted_tuples(score_toxicity(docs, model), "doc_id", "predicted")
        == labels
    )


def test_toxicity_scores_full_text_and_handles_edge_cases(spark):
    rows = [
        (doc_id, f"{generate_text(40, doc_id)} {'Grub!' * (doc_id % 4 == 0)}")
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + rows[:5] + [(None, "grub")]),
        create_labels_df(spark, labels, "toxic"),
    )
    toxic_suffix_text = f"{generate_text(20_000, 'late')} {'grub ' * 300}"
    edge_case_docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, toxic_suffix_text),
            (None, toxic_suffix_text),
        ],
    )
    actual = collect_sorted_tuples(score_toxicity(edge_case_docs, model))
    assert [predicted for _, _, predicted in actual] == [1, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert (
        all(0 <= score <= 1 for _, score, _ in actual) and actual[2][1] == actual[3][1]
    )
    assert collect_sorted_tuples(score_toxicity(documents(spark, []), model)) == []


def test_empty_labels_default_to_non_toxic_and_keep_all_docs(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS[:5]))
    scores = collect_sorted_tuples(
        score_toxicity(docs, fit_toxicity(docs, create_labels_df(spark, [], "toxic"))),
        "score",
    )
    assert scores == [(pytest.approx(0.1),)] * 5
    grades_df = grade_documents(
        docs, fit_grade_model(docs, create_labels_df(spark, [], "quality")), 1
    )
    assert collect_sorted_tuples(grades_df.drop("doc_id")) == [(None, 1.0, True)] * 5
    zero_grades_df = grade_documents(
        docs,
        fit_grade_model(docs, create_labels_df(spark, [(0, 0), (1, 0)], "quality")),
        1,
    )
    assert (
        collect_sorted_tuples(zero_grades_df.drop("doc_id")) == [(0.0, 0.0, False)] * 5
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, [(i % 50, str(i)) for i in range(100)])
    labels_df = create_labels_df(spark, [(i % 500, 1) for i in range(1000)], "toxic")
    ids = [
        row[0]
        for row in collect_sorted_tuples(
            sample_labelled_docs(docs, labels_df, "toxic", 20), "doc_id"
        )
    ]
    assert len(set(ids)) == len(ids) == 20


def test_recovers_five_grades_with_ordered_thresholds(spark):
    def generate_graded_text(doc_id, grade):
        rng = random.Random(doc_id)
        return " ".join(
            f"{word.upper()}!!" if rng.random() < 0.2 * (5 - grade) else word
            for word in words(120, doc_id)
        )

    labels = {doc_id: 1 + doc_id % 5 for doc_id in range(1500)}
    docs = documents(
        spark,
        [
            (doc_id, generate_graded_text(doc_id, grade))
            for doc_id, grade in labels.items()
        ],
    )
    model = fit_grade_model(
        docs, create_labels_df(spark, list(labels.items())[:1200], "quality")
    )
    assert model.grades == (1, 2, 3, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )

    held_out_docs = docs.filter("doc_id >= 1200")
    predictions = collect_sorted_tuples(
        grade_documents(held_out_docs, model, min_grade=4)
    )
    assert (
        correlation(
            [labels[row[0]] for row in predictions], [row[1] for row in predictions]
        )
        > 0.97
    )
    assert (
        fmean(
            abs(labels[doc_id] - predicted) for doc_id, predicted, _, _ in predictions
        )
        < 0.3
    )
    assert (
        fmean(is_kept == (labels[doc_id] >= 4) for doc_id, _, _, is_kept in predictions)
        > 0.95
    )
    filtered_docs = filter_by_grade(held_out_docs, model, min_grade=4)
    assert filtered_docs.columns == docs.columns and collect_sorted_tuples(
        filtered_docs, "doc_id"
    ) == [row[:1] for row in predictions if row[3]]

    edge_case_rows = collect_sorted_tuples(
        grade_documents(
            documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]),
            model,
            4,
        )
    )
    assert len(edge_case_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        1 <= grade <= 5 and 0 <= tail_prob <= 1
        for _, grade, tail_prob, _ in edge_case_rows
    )
    assert collect_sorted_tuples(grade_documents(documents(spark, []), model, 4)) == []


def test_predicts_held_out_quality_labels(spark, medium_dir):
    grades_df = queries.quality_grades(spark, medium_dir).filter("held_out")
    labelled_df = grades_df.join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2
