"""Tests for the clause grammar and toxicity model training. All insults are synthetic."""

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
from tripgrid.llm import grammar, lexicon
from tripgrid.llm.lexicon import BUILT_IN
from tripgrid.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
UNTARGETED_INSULT_WEIGHT = grammar.NO_TARGET_WEIGHTS[grammar.INSULT]
TOXIC_TEXTS = [
    "You are an IDIOT.",
    "I will kill you!",
    "Du bist ein Trottel",
    "That is not true, you moron",
    "She said hello. You worthless clown.",
    "She said hello, you moron.",
    "I said you are an idiot.",
    "You are an idiot, I said.",
    "I've already told you I will kill you.",
    "You idiot, who said that?",
    "Nobody likes you, idiot.",
    "We won you idiot",
    "I will kill all of you.",
    "I will hurt your family.",
    "Ich werde dich töten.",
    "Je vais te tuer.",
    "Te voy a matar.",
    "You are an id1ot",
    "You m0r0n",
    "You are an idi\N{CYRILLIC SMALL LETTER O}t",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "He said that you are an idiot.",
    'The note read "Go home. You are a moron. Bye" and was unsigned.',
    "I will never hurt you.",
    "Kill the process first.",
    "Your idiotype is in the scumble.",
    "He said, you are an idiot.",
    "You are an idiot, he said.",
    "'I will kill you,' said the villain.",
    "I was told that you are an idiot.",
    "I don't really think you are an idiot.",
    "I won’t hurt you.",
    "Ich werde dich nicht töten.",
    "No te voy a matar.",
    "Please take your trash out.",
    "Kill the process when you are done.",
    "I will beat the eggs for you.",
]


def collect_scores(spark, texts, model) -> list[float]:
    scored_df = with_toxicity(make_docs_df(spark, texts), model).select(
        "doc_id", "toxicity.score"
    )
    return [score for _, score in sorted(rows_of(scored_df))]


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("", 0),
        ("person other negator", 0),
        ("abuse", UNTARGETED_INSULT_WEIGHT),
        ("person other abuse", 1),
        ("abuse other person", 1),
        ("person other other other other other abuse", UNTARGETED_INSULT_WEIGHT),
        ("person abuse abuse", 2),
        ("person negator other abuse", grammar.NEGATION_WEIGHT),
        ("person negator negator abuse", 1),
        (
            "speech person negator abuse",
            grammar.REPORTED_SPEECH_WEIGHT * grammar.NEGATION_WEIGHT,
        ),
        (
            "quote abuse quote abuse",
            UNTARGETED_INSULT_WEIGHT * (1 + grammar.REPORTED_SPEECH_WEIGHT),
        ),
        ("other intent harm person", 1),
        ("harm person abuse", 2),
        ("other harm person", grammar.NO_INTENT_WEIGHT),
        ("intent object harm", 1),
        ("intent person harm", grammar.NO_TARGET_WEIGHTS[grammar.THREAT]),
        ("harm other person", grammar.NO_TARGET_WEIGHTS[grammar.THREAT]),
        ("harm filler filler person", 1),
        ("owner abuse", UNTARGETED_INSULT_WEIGHT),
        ("negator person pause abuse", 1),
        ("negator belief person other other abuse", grammar.NEGATION_WEIGHT),
        ("self speech person abuse", 1),
        ("speech other pause other person abuse", grammar.REPORTED_SPEECH_WEIGHT),
        ("person abuse pause other speech", grammar.REPORTED_SPEECH_WEIGHT),
    ],
)
def test_weights_multiply_across_rules_and_sum_across_matches(clause, weight):
    words = [(symbol, 0.5) for symbol in clause.split()]
    assert grammar.Grammar().weigh(words) == pytest.approx(0.5 * weight)


def test_toxicity_depends_on_clause_context(spark):
    predictions = [
        score >= 0.7
        for score in collect_scores(
            spark, TOXIC_TEXTS + NON_TOXIC_TEXTS, ToxicityModel()
        )
    ]
    assert predictions == [True] * len(TOXIC_TEXTS) + [False] * len(NON_TOXIC_TEXTS)


def test_clause_offsets_are_correct_at_end_of_long_text(spark):
    text = f"İ😀 {LONG_TEXT} You idiot"
    scored_df = with_toxicity(make_docs_df(spark, [text]), ToxicityModel())
    (clause,) = scored_df.select("toxicity.clauses").first().clauses
    assert (text[clause.start : clause.end], clause.weight) == (" You idiot", 1)


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark):
    rng = Random(4)

    def generate_document(label: int) -> str:
        insults = [
            "zorg" + generate_text(rng, 1).lower().strip(".") for _ in range(2 * label)
        ]
        return " ".join([generate_text(rng, 40), *insults, generate_text(rng, 40)])

    labels = [int(rng.random() < 0.15) for _ in range(500)]
    texts = list(map(generate_document, labels))
    original = generate_text(rng, 60, "north")
    near_duplicates = [
        f"{replace_random_words(rng, original, 2)} zorgla zorgmi" for _ in range(12)
    ]
    labels_df = make_df(
        spark, list(enumerate(labels[:300] + [1] * len(near_duplicates))), LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        with_conflicting_columns(make_docs_df(spark, texts[:300] + near_duplicates)),
        labels_df,
    )
    assert set(model.lexicon) - set(BUILT_IN) == {"zorg*"}
    scores = np.array(collect_scores(spark, [*texts[300:], original], model))
    assert ((scores >= 0.7) == [*labels[300:], 0]).all()


def generate_abusive_text(rng: Random, *stems: str) -> str:
    insults = [
        stem + generate_text(rng, 1).lower().strip(".")
        for stem in stems
        for _ in range(3)
    ]
    return " ".join([generate_text(rng, 20), *insults, generate_text(rng, 20)])


def test_learns_rare_stem_despite_many_long_near_duplicates(spark):
    rng = Random(5)
    original = generate_text(rng, 4_000, "north")
    near_duplicates = [
        f"{replace_random_words(rng, original, 2)} zorgla zorgmi zorgco zorgra"
        for _ in range(300)
    ]
    toxic_texts = near_duplicates + [
        generate_abusive_text(rng, "quaz") for _ in range(20)
    ]
    clean_texts = [generate_text(rng, 40) for _ in range(1_000)]
    labels_df = make_df(
        spark,
        list(enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))),
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        make_docs_df(spark, toxic_texts + clean_texts), labels_df
    )
    assert "quaz*" in model.lexicon
    unseen_df = make_docs_df(
        spark, [generate_abusive_text(rng, "quaz"), generate_text(rng, 40)]
    )
    assert rows_of(drop_toxic(unseen_df, model).select("doc_id")) == [(1,)]


def test_candidate_page_size_does_not_affect_learned_terms(spark, monkeypatch):
    rng = Random(6)
    stems = ["zorg", "quaz", "plix", "wump"]
    toxic_rows = [
        (generate_abusive_text(rng, *rng.sample(stems, 1 + n % 2)), 1)
        for n in range(60)
    ]
    clean_rows = [(generate_text(rng, 40), 0) for _ in range(400)]
    sample_df = make_df(spark, toxic_rows + clean_rows, "text string, label int")
    baseline = lexicon.learn_abusive_terms(sample_df, BUILT_IN)
    assert set(baseline) == {f"{stem}*" for stem in stems}
    for page_size in (1, 5):
        monkeypatch.setattr(lexicon, "_PAGE_ENTRIES", page_size)
        assert list(lexicon.learn_abusive_terms(sample_df, BUILT_IN).items()) == list(
            baseline.items()
        )


@pytest.mark.parametrize("labels", [[], [(0, 1), (3, 0), (4, None), (None, 1), (7, 0)]])
def test_model_fit_on_edge_cases_with_few_labels_keeps_clean_rows(spark, labels):
    docs = make_edge_case_df(spark)
    model = fit_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert labels or model == ToxicityModel()
    toxic_df = with_conflicting_columns(make_docs_df(spark, TOXIC_TEXTS))
    assert_same_rows(drop_toxic(docs.union(toxic_df), model), rows_of(docs))
    assert drop_toxic(docs.limit(0), model).count() == 0
