"""Tests for block-max WAND against exhaustive scoring, and for benchmark contamination detection."""

from random import Random

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    make_docs_df,
    replace_random_words,
    make_edge_case_df,
    generate_text,
    with_conflicting_columns,
)
from tripgrid.llm.decontamination import drop_contaminated, split_questions, with_leaks
from tripgrid.llm.wand import BlockMaxIndex

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block", [1, 4, 32])
@pytest.mark.parametrize("threshold", [1, 60, 250])
def test_wand_matches_exhaustive_scoring(block, threshold):
    rng = np.random.default_rng(block)
    posting_mask = rng.random((40, 300)) < rng.random((40, 1)) ** 3
    impacts = posting_mask * np.ceil(5 * rng.pareto(1.2, posting_mask.shape)).astype(
        np.int64
    )
    index = BlockMaxIndex(*np.nonzero(posting_mask), impacts[posting_mask], block)
    query_term_mask = rng.random((120, len(index.terms))) < 0.15
    scores = query_term_mask @ impacts[index.terms]
    expected = [[*pair, scores[*pair]] for pair in np.argwhere(scores >= threshold)]
    assert expected
    assert (
        sorted(index.search(*np.nonzero(query_term_mask), threshold).tolist())
        == expected
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 8_000])
def test_detects_injected_benchmark_items_at_any_position(spark, max_index_bytes):
    rng = Random(10)
    prompt = "Choose the best answer to this question:"
    items = [
        (n, f"{prompt} {generate_text(rng, 24)}", generate_text(rng, 8))
        for n in range(40)
    ]
    items += [
        (40, generate_text(rng, 400), None),
        (None, generate_text(rng, 20), "B"),
        (41, "La mi", None),
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    cases = {
        **{
            f"{generate_text(rng, offset)} {item_texts[0]} {generate_text(rng, 90)}": [
                0
            ]
            for offset in range(70)
        },
        item_texts[1].upper().replace(" ", ",\n"): [1],
        replace_random_words(rng, item_texts[2], 3): [2],
        f"{item_texts[3]} {LONG_TEXT} {item_texts[4]}": [3, 4],
        items[5][1]: [5],
        " ".join(item_texts[40].split()[200:220]): [40],
        item_texts[41]: [None],
        f"{prompt} {item_texts[42]} {generate_text(rng, 50)}": [],
        " ".join(sorted(item_texts[6].split())): [],
    }
    benchmark_df = with_conflicting_columns(
        make_df(spark, [*items, items[0], (42, None, None)], ITEMS_SCHEMA), "item"
    )
    result_df = with_leaks(
        make_docs_df(spark, list(cases)), benchmark_df, max_index_bytes=max_index_bytes
    )
    leaks_by_text = dict(rows_of(result_df.select("text", "leaks")))
    assert [
        [leak["item_id"] for leak in leaks_by_text[text]] for text in cases
    ] == list(cases.values())
    for text, overlaps in {next(iter(cases)): (1, 1), items[5][1]: (1, 0)}.items():
        assert (
            leaks_by_text[text][0]["question_overlap"],
            leaks_by_text[text][0]["answer_overlap"],
        ) == overlaps


def test_splits_items_after_question_or_before_last_sentence(spark):
    texts = ["Who? Why? So. Yes.", "One. Two! Three.", "Only one.", None]
    expected = [
        ("Who? Why?", " So. Yes."),
        ("One. Two!", " Three."),
        ("Only one.", ""),
        ("", ""),
    ]
    assert (
        rows_of(split_questions(make_docs_df(spark, texts)).drop("doc_id", "text"))
        == expected
    )


@pytest.mark.parametrize(
    "questions", [[], [None], [generate_text(Random(11), 20, "north")]]
)
def test_preserves_uncontaminated_edge_case_rows(spark, questions):
    benchmark_df = make_df(
        spark, [(1, question, None) for question in questions], ITEMS_SCHEMA
    )
    docs_df = make_edge_case_df(spark)
    contaminated_df = with_conflicting_columns(
        make_docs_df(spark, list(filter(None, questions)))
    )
    assert_same_rows(
        drop_contaminated(docs_df.union(contaminated_df), benchmark_df),
        rows_of(docs_df),
    )
