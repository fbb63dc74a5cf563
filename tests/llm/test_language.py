"""Tests for language identification, evaluated on held-out data."""

from random import Random

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripgrid.llm.language import FtrlParams, fit_language_model, with_language

DOCS_SCHEMA = "text string, lang string"


def generate_examples(rng: Random, num_examples: int) -> list[tuple]:
    languages = rng.choices(list(SYLLABLES), [1, 12, 3], k=num_examples)
    return [
        (generate_text(rng, rng.randint(2, 60), language), language)
        for language in languages
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "north"), ("123", "numbers"), ("la mi co", None)]
    return with_conflicting_columns(
        make_df(spark, generate_examples(Random(16), 600) + invalid_rows, DOCS_SCHEMA),
        "language",
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_training_rows=300)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    predictions_df = with_language(
        make_df(spark, generate_examples(Random(17), 400), DOCS_SCHEMA), model
    )
    is_correct, scores = zip(
        *rows_of(
            predictions_df.select(
                predictions_df.lang == predictions_df.lang_pred, "score"
            )
        )
    )
    assert model.languages == ("east", "north", "south")
    assert np.mean(is_correct) >= 0.99
    assert np.mean(scores) == pytest.approx(np.mean(is_correct), abs=0.1)


def test_l1_penalty_increases_sparsity(training, model):
    sparse_model = fit_language_model(
        training, max_training_rows=300, ftrl=FtrlParams(l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )
    assert (sparse_model.idf == model.idf).all()


def test_heavily_duplicated_language_keeps_its_sample_share(spark):
    rng = Random(18)
    rows = [
        (generate_text(rng, 12, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    duplicates_df = (
        make_df(spark, [("vik", "north")], DOCS_SCHEMA)
        .crossJoin(spark.range(200_000))
        .drop("id")
    )
    model = fit_language_model(
        make_df(spark, rows, DOCS_SCHEMA).union(duplicates_df), max_training_rows=60
    )
    held_out_rows = [
        (generate_text(rng, 12, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    predictions_df = with_language(make_df(spark, held_out_rows, DOCS_SCHEMA), model)
    assert (
        predictions_df.filter(predictions_df.lang != predictions_df.lang_pred).count()
        == 0
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = with_language(
        with_conflicting_columns(make_edge_case_df(spark), "score"), model
    )
    rows = rows_of(predictions_df.select("text", "lang_pred", "score"))
    assert len(rows) == len(make_edge_case_rows())
    for text, language, score in rows:
        if any(map(str.isalpha, text or "")):
            assert language in (["south"] if text == LONG_TEXT else SYLLABLES)
            assert 0.33 < score <= 1
        else:
            assert (language, score) == ("und", 0)


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([("la", "south")], ("south", 1))]
)
def test_trains_with_zero_or_one_language(spark, rows, answer):
    model = fit_language_model(make_df(spark, rows, DOCS_SCHEMA))
    docs_df = make_df(spark, [("text", None)], DOCS_SCHEMA)
    assert rows_of(with_language(docs_df, model).select("lang_pred", "score")) == [
        answer
    ]
    assert with_language(docs_df.limit(0), model).count() == 0
