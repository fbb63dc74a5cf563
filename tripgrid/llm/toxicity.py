"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

"You are an idiot" scores higher than an isolated "idiot", and far higher than "you are not an
idiot" or reported speech. Labels are used to add abusive terms to the lexicon and to calibrate the
mapping from clause weights to a probability. Scoring takes a single pass with no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.batches import unused_column_name, with_text_columns
from tripgrid.llm.grammar import ATTACK_TRANSDUCERS, Grammar
from tripgrid.llm.lexicon import (
    BUILT_IN,
    Lexicon,
    obfuscated_variants,
    learn_abusive_terms,
    look_up,
)
from tripgrid.llm.training import MAX_TRAINING_ROWS, labelled_sample, sigmoid
from tripgrid.scaling.workspace import checkpoint

# Prior log-odds coefficient of each feature aggregated from a text's clauses.
PRIOR = {
    "constant": -4.0,
    "total": 3.0,
    "unambiguous": 3.0,
    "density": 1.0,
    "excused": 0.0,
}

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 50
# Words below this strength also have benign uses.
_UNAMBIGUOUS_STRENGTH = 0.95
_DENSE_CHARACTERS = 1_000
_QUOTES = '"“”„«»'
_PAUSES = ",:–—"
_TOKEN = re.compile(rf"[^\W_]+(?:'t\b)?|[{_QUOTES}{_PAUSES}]")
_CLAUSE_END = re.compile(r"[.!?;\n]|,(?= (?:but|aber|sondern|mais|pero)\b)")
_QUOTATION = re.compile(rf"[{_QUOTES}][^{_QUOTES}\n]*[{_QUOTES}]")


class Clause(NamedTuple):
    """A matched clause, with offsets in code points.

    ``unambiguous`` is the weight contributed by words with no benign use, and ``excused`` is the
    weight discounted for negation or reported speech.
    """

    start: int
    end: int
    weight: float
    unambiguous: float
    excused: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and one coefficient per feature in ``PRIOR``. The defaults require no training."""

    lexicon: Lexicon = field(default_factory=lambda: BUILT_IN)
    coefficients: tuple[float, ...] = tuple(PRIOR.values())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    lexicon: Lexicon = BUILT_IN,
    max_training_rows: int = MAX_TRAINING_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Extend ``lexicon`` and calibrate the score on at most ``max_training_rows`` documents.

    Null ids and labels are ignored and duplicates count once. With no labels, defaults are kept.
    """
    sample = checkpoint(
        labelled_sample(docs, labels, label, max_training_rows, key, text)
    )
    lexicon = {**learn_abusive_terms(sample, lexicon), **lexicon}
    parser = _ClauseParser(lexicon)
    featurized = with_text_columns(
        sample,
        "text",
        lambda texts: dict(zip(PRIOR, parser.read(texts)[1].T)),
        ", ".join(f"{name} double" for name in PRIOR),
    )
    table = featurized.select(
        F.xxhash64("text").alias("draw"), "label", *PRIOR
    ).toArrow()
    table = table.sort_by("draw")
    features = np.column_stack([table[name].to_numpy() for name in PRIOR])
    return ToxicityModel(lexicon, _calibrate(features, table["label"].to_numpy()))


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add an ``output`` struct column with a ``score`` from 0 to 1 and the matched ``clauses``.

    Null and empty texts have no clauses and get the same score as any other text without a match.
    """
    parser = _ClauseParser(model.lexicon)

    def score_batch(texts: pa.Array) -> dict[str, list]:
        clauses, features = parser.read(texts)
        scores = sigmoid((features * model.coefficients).sum(axis=1))
        return {output: list(zip(scores.tolist(), clauses))}

    clause_type = "struct<start: int, end: int, weight: double, unambiguous: double, excused: double>"
    schema = f"{output} struct<score: double, clauses: array<{clause_type}>>"
    return with_text_columns(docs, text, score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, *, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    toxicity_col = unused_column_name(docs)
    scored = with_toxicity(docs, model, text=text, output=toxicity_col)
    return scored.filter(F.col(toxicity_col)["score"] < threshold).drop(toxicity_col)


class _ClauseParser:
    """Finds clauses containing an abusive or violent word and scores them with the grammar."""

    def __init__(self, lexicon: Lexicon) -> None:
        punctuation = dict.fromkeys(_QUOTES, ("quote", 1.0)) | dict.fromkeys(
            _PAUSES, ("pause", 1.0)
        )
        self._lexicon = {**obfuscated_variants(lexicon), **lexicon, **punctuation}
        self._grammar = Grammar()
        self._without_excuses = Grammar(ATTACK_TRANSDUCERS)
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, (kind, _) in self._lexicon.items():
            if kind in ("abuse", "harm"):
                self._triggers.add_word(term.removesuffix("*"))
        self._triggers.make_automaton()

    def read(self, texts: pa.Array) -> tuple[list[list[Clause]], np.ndarray]:
        """Return each text's matched clauses and its feature vector, in ``PRIOR`` order."""
        clauses_by_text = []
        features = np.zeros((len(texts), len(PRIOR)))
        for row, text in zip(features, texts.to_pylist()):
            # The dotted capital I is the only letter that would shift offsets when lowercased.
            clauses = list(
                self._clauses(text.replace("İ", "i").replace("’", "'").lower())
            )
            total = sum(clause.weight for clause in clauses)
            unambiguous = sum(clause.unambiguous for clause in clauses)
            density = total / (1 + len(text) / _DENSE_CHARACTERS)
            discount = sum(clause.excused for clause in clauses)
            row[:] = (
                1,
                np.log1p(total),
                *(min(x, 1) for x in (unambiguous, density, discount)),
            )
            clauses_by_text.append(clauses)
        return clauses_by_text, features

    def _clauses(self, text: str) -> Iterator[Clause]:
        matches = self._triggers.iter(text) if len(self._triggers) else ()
        hits = [
            last
            for last, size in matches
            if last < size or not text[last - size].isalnum()
        ]
        if not hits:
            return
        bounds = [0, *(match.end() for match in _CLAUSE_END.finditer(text)), len(text)]
        quote_offsets = [
            i for q in _QUOTATION.finditer(text) for i in (q.start(), q.end() - 1)
        ]
        for clause_index in sorted({bisect_right(bounds, hit) for hit in hits}):
            start, end = bounds[clause_index - 1], bounds[clause_index]
            words = [
                look_up(self._lexicon, word)
                for word in _TOKEN.findall(text, start, end)
            ]
            if bisect_left(quote_offsets, start) % 2:
                words.insert(0, ("quote", 1.0))
            if weight := self._grammar.weigh(words):
                unambiguous = [
                    (kind, x if x >= _UNAMBIGUOUS_STRENGTH else 0.0)
                    for kind, x in words
                ]
                discount = self._without_excuses.weigh(words) - weight
                yield Clause(
                    start, end, weight, self._grammar.weigh(unambiguous), discount
                )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards ``PRIOR``, using clipped Newton steps."""
    prior = np.array(list(PRIOR.values()))
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) + _PRIOR_STRENGTH * (
            prior - coefficients
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients += step / max(1, np.linalg.norm(step))
    return tuple(coefficients.tolist())
