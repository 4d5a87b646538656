"""Tests for the three classifiers: held-out accuracy, label leakage and solvers."""

import random
from collections import Counter
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import queries
from kerbflow.llm.arrays import list_lengths, lengths_to_offsets
from kerbflow.llm.grams import SparseRows
from kerbflow.llm.language_id import fit_languages, identify_languages
from kerbflow.llm.linear_svm import fit_linear_svm
from kerbflow.llm.quality_classifier import fit_quality, score_quality
from kerbflow.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from kerbflow.llm.training import Sigmoid, labelled_sample
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    documents_table,
    to_dataframe,
    labels_table,
    prose,
    read,
)

REPORTS = {
    "lang": queries.document_languages,
    "toxic": queries.toxicity_scores,
    "quality": queries.quality_scores,
}
parametrize_reports = pytest.mark.parametrize("target", REPORTS)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def reports(spark, typical_corpus):
    return {
        target: sorted(run(spark, typical_corpus).collect())
        for target, run in REPORTS.items()
    }


def test_language_id_accuracy_on_held_out_documents(reports, typical_corpus):
    truth = dict(read(typical_corpus, "documents", "doc_id", "lang"))
    held_out = [row for row in reports["lang"] if row.held_out]
    assert mean(row.lang_pred == truth[row.doc_id] for row in held_out) >= 0.98
    assert mean(row.rejected for row in held_out) <= 0.03


@pytest.mark.parametrize(("target", "threshold"), [("toxic", 0.3), ("quality", 0.7)])
def test_per_class_recall_on_held_out_documents(spark, data_root, target, threshold):
    data_dir = str(data_root / "sf0.1")
    truth = dict(read(data_dir, "labels", "doc_id", target))
    rows = REPORTS[target](spark, data_dir).filter("held_out").collect()
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label for row in rows if truth.get(row.doc_id) == label
            )
            >= 0.9
        )


@parametrize_reports
def test_held_out_labels_do_not_leak_into_model(
    spark, reports, typical_corpus, tmp_path, target
):
    label_patches = {"documents": {"lang": "xx"}, "labels": {"quality": 0, "toxic": 1}}
    for name, patch in label_patches.items():
        table = pq.read_table(f"{typical_corpus}/{name}.parquet")
        rows = [
            row | patch if is_held_out(row["doc_id"]) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], table.schema), tmp_path / f"{name}.parquet"
        )
    assert sorted(REPORTS[target](spark, str(tmp_path)).collect()) == reports[target]


@parametrize_reports
def test_every_edge_case_row_is_scored_on_text_only(spark, odd_corpus, target):
    rows = REPORTS[target](spark, odd_corpus).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (i, is_held_out(i)) for i, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert scores[-5] == scores[2**62]
    assert scores[0] == scores[1] == scores[2] == scores[3]


@parametrize_reports
def test_empty_corpus_returns_no_rows(spark, empty_corpus, target):
    assert REPORTS[target](spark, empty_corpus).collect() == []


def test_models_fitted_without_labels_return_defaults():
    docs = documents(prose(0), None)
    labels = to_dataframe(labels_table([(0, None, None)]))
    assert collect_by_doc_id(
        score_quality(docs, fit_quality(docs, labels)), "score"
    ) == [0.5, 0.5]
    assert (
        max(
            collect_by_doc_id(score_toxicity(docs, fit_toxicity(docs, labels)), "score")
        )
        < 0.01
    )
    model = fit_languages(to_dataframe(documents_table([(0, prose(0))], [None])))
    assert collect_by_doc_id(identify_languages(docs, model), "nearest_language") == [
        "und",
        "und",
    ]


def test_text_far_from_every_centroid_is_rejected(spark, typical_corpus):
    model = fit_languages(queries.read_table(spark, typical_corpus, "documents"))
    assert min(Counter(model.languages).values()) > 1
    docs = documents(
        "Курьер везёт заказ через весь город к реке", "12 + 34 = 46 🛵", "", None
    )
    predictions = identify_languages(docs, model).cache()
    assert collect_by_doc_id(predictions, "language") == ["und"] * 4
    assert [
        name == "und" for name in collect_by_doc_id(predictions, "nearest_language")
    ] == [0, 1, 1, 1]


def test_language_ties_are_broken_alphabetically():
    model = fit_languages(
        to_dataframe(documents_table([(0, "same"), (1, "same")], ["zz", "aa"]))
    )
    assert collect_by_doc_id(
        identify_languages(documents("same"), model), "language"
    ) == ["aa"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 4, 7]), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert maximal_segments(positive_scores, -2) == brute_force.maximal_segments(
        scores, 0, len(scores)
    )


def test_finds_toxic_passages_at_both_ends_of_long_text():
    # The insults are made-up words.
    insults = "grumbo snarfle grumbo"
    texts = [f"{prose(n)} {insults}" if n % 4 == 0 else prose(n) for n in range(120)]
    labels = to_dataframe(labels_table((n, 1, int(n % 4 == 0)) for n in range(120)))
    model = fit_toxicity(documents(*texts), labels)

    filler = prose(500, 20_000)
    docs = documents(f"{insults} {filler} SNARFLES grumbo", filler)
    toxic, clean = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [(p.first_word, p.last_word) for p in toxic.passages] == [
        (0, 2),
        (20_003, 20_004),
    ]
    assert clean.passages == []
    assert clean.score < 0.1 < 0.9 < toxic.score


def test_training_sample_is_bounded_and_deduplicated():
    docs = documents(*[prose(0)] * 50, *map(prose, range(1, 51)))
    labels = to_dataframe(labels_table((n, 1, 0) for n in [*range(100), 99, None]))
    assert labelled_sample(docs, labels, "quality", 1000).count() == 51
    assert 0 < labelled_sample(docs, labels, "quality", 20).count() <= 20


@pytest.mark.parametrize("features_per_shard", [1000, 40])
def test_dual_descent_converges_to_known_optimum(spark, features_per_shard):
    def encode_multi_hot(features: pa.ListArray) -> SparseRows:
        indices = features.flatten().to_numpy()
        return SparseRows(
            lengths_to_offsets(list_lengths(features)), indices, np.ones(len(indices))
        )

    # Features 0 and 1 each identify one class; feature 2 is uninformative.
    rows = [(n, n % 2 == 0, [n % 2, 2]) for n in range(40)]
    examples = spark.createDataFrame(
        rows, "family long, label boolean, features array<int>"
    )
    weights = fit_linear_svm(
        examples.cache(), encode_multi_hot, 3, 10.0, 20, 1e-3, features_per_shard
    )
    assert weights == pytest.approx([1, -1, 0, 0], abs=0.02)


def test_platt_scaling_recovers_known_parameters():
    rng = random.Random(0)
    raw_scores = [rng.uniform(-3, 3) for _ in range(20_000)]
    labels = [rng.random() < 1 / (1 + np.exp(1 - 2 * score)) for score in raw_scores]
    assert Sigmoid(1, 0).refit(raw_scores, labels) == pytest.approx((2, -1), abs=0.1)
