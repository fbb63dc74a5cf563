"""Tests for the additive model and quality classifier, evaluated on held-out data."""

from random import Random

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripgrid.llm.additive import fit_additive_model
from tripgrid.llm.quality import fit_quality_model, with_quality
from tripgrid.llm.training import labelled_sample

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[::6] for _ in range(6)),
]


def generate_examples(rng: Random, num_examples: int) -> tuple[list[str], list[int]]:
    labels = [rng.randint(0, 1) for _ in range(num_examples)]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in labels]
    return [
        text if label else rng.choice(TEXT_CORRUPTIONS)(text)
        for text, label in zip(texts, labels)
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_examples(Random(1), 300)
    labels_df = make_df(
        spark, [*enumerate(labels), (0, None), (None, 1), (999, 0)], LABELS_SCHEMA
    )
    return fit_quality_model(
        with_conflicting_columns(make_docs_df(spark, texts)),
        with_conflicting_columns(labels_df),
    )


def test_classifies_held_out_texts_accurately(spark, model):
    texts, labels = generate_examples(Random(2), 200)
    scores = dict(rows_of(with_quality(make_docs_df(spark, texts), model).drop("text")))
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == label for doc_id, label in enumerate(labels)]
        )
        >= 0.98
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(3).normal(size=(3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:2000], labels[:2000], n, 40) for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean((main_effects_model.log_odds(features[2000:]) > 0) == labels[2000:])
        < 0.6
    )
    assert (
        np.mean((pairwise_model.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.93
    )


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, model):
    scored_df = with_quality(
        with_conflicting_columns(make_edge_case_df(spark), "quality"), model
    )
    rows = rows_of(scored_df.select("text", "quality"))
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in rows)
    assert len({(text or "", score) for text, score in rows}) == len(
        {text or "" for text, _ in rows}
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_docs_df(spark, ["one", None])
    model = fit_quality_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert (
        rows_of(with_quality(docs_df, model).select("quality"))
        == [(pytest.approx(score),)] * 2
    )
    assert with_quality(docs_df.limit(0), model).count() == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_docs_df(spark, [f"text {i}" for i in range(50)])
    labels_df = make_df(spark, [(i, i % 2) for i in range(200)], LABELS_SCHEMA)
    samples = [
        sorted(rows_of(labelled_sample(df, labels_df, "quality", 10, "doc_id", "text")))
        for df in (docs_df, docs_df.union(docs_df).repartition(3))
    ]
    assert len(samples[0]) == 10
    assert samples[0] == samples[1]
