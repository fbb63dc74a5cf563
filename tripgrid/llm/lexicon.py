"""Lexicon for the toxicity grammar: built-in words and abusive terms learned from labelled data.

Each term is a lowercase word, or a stem ending in ``*`` that matches longer words with that prefix.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm import arrays
from tripgrid.llm.batches import map_text_batches
from tripgrid.scaling.ragged import group_ids_from_offsets
from tripgrid.scaling.workspace import checkpoint_and_count

Lexicon = Mapping[str, tuple[str, float]]
_Counts = Column | np.ndarray

STEM_LENGTHS = range(3, 9)

# Common English, German, French and Spanish words for each word class.
_WORDS = {
    "abuse": """asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb dumbass
        fool fools idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid
        trash vermin worthless
        abschaum arschloch dummkopf idioten trottel versager vollidiot
        abruti connard connasse crétin imbécile ordure salaud
        cabrón estúpida estúpido gilipollas idiota imbécil pendejo""",
    "harm": """beat destroy hurt kill murder punch shoot stab strangle
        erschieße erschießen töte töten umbringen verprügle verprügeln frapper tuer golpear matar""",
    "intent": "going gonna ll shall should wanna will werde werden allons vais vamos voy",
    "person": "he her him she them they u you yourself yourselves dir du toi tu eres tú usted",
    "object": "dich euch te vous",
    "owner": "your yours",
    "self": "i we ich wir j je nous yo",
    "negator": """ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody nor
        not shouldn't wasn't weren't won't wouldn't
        kein keine nicht nie niemals jamais pas jamás nunca""",
    "belief": "believe mean say saying think denke glaube crois pense creo pienso",
    "filler": "all already both even just of really such ve very",
    "speech": """alleged called claimed claims quoted said says shouted told wrote yelled
        nannte sagte schrieb disait dit écrit dijo escribió llamó""",
}
BUILT_IN: Lexicon = {
    word: (kind, 1.0) for kind, words in _WORDS.items() for word in words.split()
}

# Leetspeak digits and Cyrillic homoglyphs substituted for letters to evade word filters.
_LOOK_ALIKES = {"a": "4а", "e": "3е", "i": "1і", "o": "0о", "s": "5ѕ", "t": "7"}
_LEAST_DISGUISED_LENGTH = 5

# Number of candidates collected per page. Does not affect which terms are learned.
_PAGE_ENTRIES = 2_000
_MOST_USES = 4
_LEAST_TEXTS = 2
_LEAST_PRECISION = 0.6
_LEAST_EVIDENCE = 18.0
_BATCH_BYTES = 4 << 20


def look_up(lexicon: Lexicon, word: str) -> tuple[str, float]:
    """Return a word's class and strength by exact match, falling back to its longest stem."""
    if word in lexicon:
        return lexicon[word]
    for length in reversed(STEM_LENGTHS):
        if length < len(word) and (stem := word[:length] + "*") in lexicon:
            return lexicon[stem]
    return "other", 1.0


def obfuscated_variants(lexicon: Lexicon) -> Lexicon:
    """Generate leetspeak and homoglyph variants of abusive words that meet the minimum length.

    A variant replaces one position, every occurrence of one letter, or all replaceable letters.
    """
    leet_table = {ord(letter): glyphs[0] for letter, glyphs in _LOOK_ALIKES.items()}
    variants = {}
    for word, entry in lexicon.items():
        if (
            entry[0] == "abuse"
            and word.isalpha()
            and len(word) >= _LEAST_DISGUISED_LENGTH
        ):
            spellings = {word.translate(leet_table)}
            for i, letter in enumerate(word):
                for glyph in _LOOK_ALIKES.get(letter, ""):
                    spellings |= {
                        word[:i] + glyph + word[i + 1 :],
                        word.replace(letter, glyph),
                    }
            variants |= {
                spelling: entry for spelling in spellings if not spelling.isdigit()
            }
    return variants


def learn_abusive_terms(sample: DataFrame, base_lexicon: Lexicon) -> Lexicon:
    """Learn words and stems that cover toxic texts with no abusive term from ``base_lexicon``.

    ``sample`` has ``text`` and ``label`` columns. Spark counts every word and stem by label, and
    terms are then selected by greedy set cover. Each selection removes the texts it covers from the
    counts, so benign words in a heavily duplicated toxic text are not flagged. Candidates are
    collected in pages, each ranked on the uncovered texts, until none has enough evidence.
    """
    abusive_terms = (
        re.escape(term) for term, (kind, _) in base_lexicon.items() if kind == "abuse"
    )
    abuse_pattern = (
        "|".join(term.replace(r"\*", r"\w+") for term in abusive_terms) or "(?!)"
    )
    is_covered = (F.col("label") == 1) & F.lower("text").rlike(
        rf"(?U)\b(?:{abuse_pattern})\b"
    )
    sample = sample.filter(~is_covered)
    label_counts = dict(sample.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return {}
    prior = label_counts[1] / (label_counts[0] + label_counts[1])
    toxic_df = sample.filter(F.col("label") == 1).withColumn(
        "text_id", F.xxhash64("text")
    )
    counts = _term_counts(sample).withColumn("support", F.col("toxic"))
    learned_terms = {}
    covered_ids = []
    uncovered_df = toxic_df
    while True:
        candidates, num_candidates = checkpoint_and_count(
            _candidate_terms(counts, prior)
        )
        if not num_candidates:
            return learned_terms
        page = _top_candidates(candidates)
        occurrences = map_text_batches(
            uncovered_df,
            partial(_candidate_occurrences, page["entry"].combine_chunks()),
            "text_id long, entry int, uses byte",
        )
        is_last_page = num_candidates == page.num_rows
        selected = list(
            _greedy_set_cover(page, occurrences.toArrow(), prior, is_last_page)
        )
        learned_terms |= {term: ("abuse", strength) for term, strength, _ in selected}
        if is_last_page or not selected:
            return learned_terms
        covered_ids += [text_ids for _, _, text_ids in selected]
        covered_df = sample.sparkSession.createDataFrame(
            pa.table({"text_id": np.concatenate(covered_ids)})
        )
        uncovered_df = toxic_df.join(F.broadcast(covered_df), "text_id", "left_anti")
        support_df = _term_counts(uncovered_df).select(
            "entry", "toxic_texts", F.col("toxic").alias("support")
        )
        counts = support_df.join(candidates.select("entry", "toxic", "total"), "entry")


def _term_counts(texts: DataFrame) -> DataFrame:
    """Count the toxic texts containing each term, its occurrences in them, and its total."""
    schema = "entry string, toxic_texts long, toxic long, total long"
    counts = map_text_batches(texts, _count_batch_terms, schema, _BATCH_BYTES).groupBy(
        "entry"
    )
    return counts.agg(
        *(F.sum(name).alias(name) for name in ("toxic_texts", "toxic", "total"))
    )


def _candidate_terms(counts: DataFrame, prior: float) -> DataFrame:
    """Keep terms whose ``support`` (occurrences in uncovered toxic texts) gives enough evidence.

    Evidence only decreases as texts are covered, so pruned terms could never be selected later.
    """
    precision, evidence = _score_terms(
        F.col("support"), F.col("total") - F.col("toxic"), prior, F.log
    )
    return (
        counts.withColumn("evidence", evidence)
        .filter(F.col("toxic_texts") >= _LEAST_TEXTS)
        .filter(precision >= max(prior, _LEAST_PRECISION))
        .filter(F.col("evidence") >= _LEAST_EVIDENCE)
    )


def _top_candidates(candidates: DataFrame) -> pa.Table:
    """Collect the top candidates by evidence, in tie-break order: most frequent, then longest."""
    tie_breakers = F.desc("toxic"), F.length("entry").desc(), "entry"
    top_df = candidates.orderBy(F.desc("evidence"), *tie_breakers).limit(_PAGE_ENTRIES)
    return top_df.orderBy(*tie_breakers).toArrow()


def _score_terms(
    support: _Counts, negatives: _Counts, prior: float, log: Callable
) -> tuple[_Counts, _Counts]:
    """Return each term's smoothed precision and evidence (log-likelihood ratio vs. ``prior``)."""
    precision = (support + 0.5) / (support + negatives + 1)
    return precision, support * log(precision / prior) + negatives * log(
        (1 - precision) / (1 - prior)
    )


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse term-document counts for whole words, then for each stem length.

    Each item is (vocabulary, term indices, text indices, counts capped at ``_MOST_USES``).
    """
    words = arrays.split_normalized_words(texts)
    encoded = words.strings().dictionary_encode()
    text_idx = group_ids_from_offsets(words.offsets)
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    for length in (0, *STEM_LENGTHS):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        terms = (stems if length else vocabulary).dictionary_encode()
        mask = lengths > length
        keys = (
            terms.indices.to_numpy()[codes[mask]].astype(np.int64) * len(texts)
            + text_idx[mask]
        )
        keys, counts = np.unique(keys, return_counts=True)
        yield terms.dictionary, *np.divmod(keys, len(texts)), np.minimum(
            counts, _MOST_USES
        )


def _count_batch_terms(batch: pa.RecordBatch) -> dict:
    labels = batch["label"].to_numpy()
    vocabularies = []
    term_stats = []
    for terms, term_idx, text_idx, counts in _extract_terms(batch["text"]):
        vocabularies.append(terms)
        weights = labels[text_idx], labels[text_idx] * counts, counts
        term_stats.append(
            [np.bincount(term_idx, weight, len(terms)) for weight in weights]
        )
    totals = dict(
        zip(("toxic_texts", "toxic", "total"), np.hstack(term_stats).astype(np.int64))
    )
    return {"entry": pa.concat_arrays(vocabularies), **totals}


def _candidate_occurrences(candidates: pa.Array, batch: pa.RecordBatch) -> dict:
    occurrences = []
    for terms, term_idx, text_idx, counts in _extract_terms(batch["text"]):
        candidate_idx = (
            pc.index_in(terms, candidates).fill_null(-1).to_numpy()[term_idx]
        )
        occurrences.append(
            np.stack([text_idx, candidate_idx, counts])[:, candidate_idx >= 0]
        )
    text_idx, term_idx, counts = np.hstack(occurrences)
    return {
        "text_id": batch["text_id"].take(text_idx),
        "entry": term_idx,
        "uses": counts,
    }


def _greedy_set_cover(
    page: pa.Table, occurrences: pa.Table, prior: float, is_last_page: bool
) -> Iterator[tuple[str, float, np.ndarray]]:
    """Greedily select terms by evidence, yielding (term, smoothed precision, covered text ids).

    Except on the last page, stops as soon as a term from a later page could rank highest.
    """
    text_ids, term_idx, counts = (column.to_numpy() for column in occurrences.columns)
    num_terms = page.num_rows
    total = page["total"].to_numpy()
    negatives = total - page["toxic"].to_numpy()
    strength = 1 - (negatives + 1) / (total + 2)
    _, evidence = _score_terms(page["support"].to_numpy(), negatives, prior, np.log)
    page_cutoff = min(zip(evidence, -np.arange(num_terms)))
    while len(text_ids):
        precision, evidence = _score_terms(
            np.bincount(term_idx, counts, num_terms), negatives, prior, np.log
        )
        evidence[np.bincount(term_idx, minlength=num_terms) < _LEAST_TEXTS] = 0
        evidence[precision < max(prior, _LEAST_PRECISION)] = 0
        best = int(evidence.argmax())
        if evidence[best] < _LEAST_EVIDENCE or (
            not is_last_page and (evidence[best], -best) < page_cutoff
        ):
            return
        covered_ids = text_ids[term_idx == best]
        yield page["entry"][best].as_py(), float(strength[best]), covered_ids
        uncovered = ~np.isin(text_ids, covered_ids)
        text_ids = text_ids[uncovered]
        term_idx = term_idx[uncovered]
        counts = counts[uncovered]
