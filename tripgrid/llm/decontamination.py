"""Detect benchmark contamination in training documents with BM25 retrieval and overlap checks.

Benchmark items are indexed by word trigram, ignoring case and punctuation. Each document is split
into overlapping passages, and each passage is run as a query. Retrieved candidates are verified by
measuring their question and answer overlap with the passages. Documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.llm import arrays
from tripgrid.llm.batches import (
    map_text_batches,
    named,
    unused_column_name,
    sanitize_text,
    with_text_columns,
)
from tripgrid.llm.wand import BlockMaxIndex
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.ragged import (
    offsets_from_counts,
    group_ids_from_offsets,
    concat_ranges,
)
from tripgrid.scaling.workspace import checkpoint_and_measure, written_copy

MAX_INDEX_BYTES = 8 << 20

# A leak must match QUESTION_SHARE of the question or EXCERPT_WORDS words of the item. Matches of
# fewer than LEAST_WORDS words can occur by chance and are ignored.
QUESTION_SHARE = 0.6
EXCERPT_WORDS = 13
LEAST_WORDS = 5

_TERM_WORDS = 3
# Long items are indexed in segments. Passages are twice as long, so each segment fits into one.
_SEGMENT_TERMS = 64
_K1, _B = 1.2, 0.75
# A segment is retrieved when a query reaches this fraction of the segment's total BM25 score, or
# this multiple of its mean term score, whichever is lower.
_RETRIEVAL_SHARE, _RETRIEVAL_TERMS = 0.3, 6
_THRESHOLD = 1 << 16
_LEAK_TYPE = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>"


class Leak(NamedTuple):
    """A benchmark item found in a document. ``score`` is the ratio of BM25 score to threshold."""

    item_id: int | None
    score: float
    question_overlap: float
    answer_overlap: float


def split_questions(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Split each benchmark item's text into ``question`` and ``answer`` columns.

    The answer is the text after the last question mark. Without a question mark, it is the last
    sentence, provided there is more than one.
    """
    full_text = sanitize_text(text)
    prefixes = (
        F.regexp_substr(full_text, F.lit(regex))
        for regex in (r"(?s)^.*\?", r"(?s)^.*[.!](?=\s+\S)")
    )
    question = F.coalesce(*prefixes, full_text)
    return benchmark.withColumns(
        {"question": question, "answer": F.substr(full_text, F.length(question) + 1)}
    )


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    output: str = "leaks",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add an ``output`` column listing each document's leaks, sorted by item id.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. Overlap is the fraction of
    words covered by matching trigrams. Null and empty texts have no leaks. A null question or
    answer is treated as empty, items are deduplicated, and items with fewer than ``LEAST_WORDS``
    words never match. Items are broadcast in shards of about ``max_index_bytes`` of text, and each
    additional shard requires another pass over the documents.
    """
    all_leaks_col = unused_column_name(docs, "so_far")
    shard_leaks_col = unused_column_name(docs, "latest")
    schema = f"array<{_LEAK_TYPE}>"
    docs = docs.withColumn(all_leaks_col, F.array().cast(schema))
    for shard, index in enumerate(_build_index_shards(items, max_index_bytes)):
        searched = with_text_columns(
            written_copy(docs) if shard else docs,
            text,
            lambda texts, index=index: {shard_leaks_col: index.leaks(texts)},
            f"{shard_leaks_col} {schema}",
        )
        docs = searched.withColumn(
            all_leaks_col, F.sort_array(F.concat(all_leaks_col, shard_leaks_col))
        ).drop(shard_leaks_col)
    return docs.drop(output).withColumnRenamed(all_leaks_col, output)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Drop rows in which ``with_leaks`` finds a leak, leaving the others unchanged."""
    leaks_col = unused_column_name(docs)
    checked = with_leaks(docs, items, text=text, output=leaks_col)
    return checked.filter(F.array_size(leaks_col) == 0).drop(leaks_col)


def _build_index_shards(items: DataFrame, max_bytes: int) -> Iterator["_ItemIndex"]:
    question = sanitize_text("question")
    distinct_items = items.select(
        named("item_id").cast("long").alias("item_id"),
        question.alias("question"),
        F.concat_ws(" ", question, sanitize_text("answer")).alias("text"),
    ).distinct()
    keyed_items, metrics = checkpoint_and_measure(
        distinct_items.withColumn("item", F.xxhash64(*distinct_items.columns)),
        size=F.sum(F.octet_length("text") + 16),
    )
    if not metrics["size"]:
        return
    postings = _build_bm25_postings(keyed_items)
    n_shards = math.ceil(metrics["size"] / max_bytes)
    for shard in range(n_shards):
        in_shard = F.pmod("item", n_shards) == shard
        yield _ItemIndex(
            keyed_items.filter(in_shard).toArrow(), postings.filter(in_shard).toArrow()
        )


def _build_bm25_postings(items: DataFrame) -> DataFrame:
    """Compute BM25 impact scores over all items, scaled so all segments share one threshold."""
    schema = "item long, segment long, length long, term long, uses long"
    postings = written_copy(map_text_batches(items, _segment_terms, schema))
    segments = postings.select("item", "segment", "length").distinct()
    n_segments, mean_length = segments.agg(F.count("*"), F.avg("length")).first()
    doc_freqs = Lookup.of(postings.groupBy("term").count().filter(F.col("count") > 1))
    doc_freq = F.coalesce("count", F.lit(1))
    term_freq = F.col("uses")
    idf = F.log1p((n_segments - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / F.lit(mean_length))
    scored = doc_freqs.join_to(postings, ["term"], "left").withColumn(
        "score", idf * term_freq * (_K1 + 1) / (term_freq + length_norm)
    )
    segment_window = Window.partitionBy("item", "segment")
    min_score = F.least(
        _RETRIEVAL_SHARE * F.sum("score").over(segment_window),
        _RETRIEVAL_TERMS * F.avg("score").over(segment_window),
    )
    impact = F.ceil(F.col("score") / min_score * _THRESHOLD)
    return scored.select("item", "segment", "term", impact.alias("impact"))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_normalized_words(texts)
    terms, offsets = arrays.hash_word_ngrams(words.hashes(), words.offsets, _TERM_WORDS)
    return terms.view(np.int64), offsets


def _segment_terms(items: pa.RecordBatch) -> dict:
    terms, offsets = _terms(items["text"])
    lengths = np.diff(offsets)
    n_segments = -(-lengths // _SEGMENT_TERMS)
    item = group_ids_from_offsets(offsets_from_counts(n_segments))
    segment = concat_ranges(0, n_segments)
    segment_offsets = np.append(
        offsets[item] + segment * lengths[item] // n_segments[item], len(terms)
    )
    terms, term_freqs, term_offsets = arrays.distinct_per_text(terms, segment_offsets)
    metadata = {
        "item": items["item"].to_numpy()[item],
        "segment": segment,
        "length": np.diff(segment_offsets),
    }
    repeated = {
        name: np.repeat(values, np.diff(term_offsets))
        for name, values in metadata.items()
    }
    return {**repeated, "term": terms, "uses": term_freqs}


class _ItemIndex:
    """An inverted index over one benchmark shard, along with each item's term sequence."""

    def __init__(self, items: pa.Table, postings: pa.Table) -> None:
        items = items.sort_by("item")
        self._ids = items["item_id"].to_pylist()
        self._terms, self._offsets = _terms(items["text"].combine_chunks())
        questions = arrays.split_normalized_words(items["question"].combine_chunks())
        self._question_words = np.diff(questions.offsets)
        item_key, segment, term, impact = (
            column.to_numpy() for column in postings.columns
        )
        item = np.searchsorted(items["item"].to_numpy(), item_key)
        _, first_idx, entry = np.unique(
            item << 32 | segment, return_index=True, return_inverse=True
        )
        self._item_of = item[first_idx]
        self._index = BlockMaxIndex(term, entry, impact)

    def leaks(self, texts: pa.Array) -> list[list[Leak]]:
        """Query the index with every passage and return the verified leaks for each text."""
        terms, offsets = _terms(texts)
        passage_offsets = offsets_from_counts(np.diff(offsets) // _SEGMENT_TERMS + 1)
        positions, term_ids = arrays.lookup_hashes(self._index.terms, terms)
        rows = np.searchsorted(offsets, positions, "right") - 1
        strides = (positions - offsets[rows]) // _SEGMENT_TERMS
        passages = passage_offsets[rows] + [strides, np.maximum(strides - 1, 0)]
        candidates = defaultdict(list)
        for passage, entry, score in self._index.search(
            passages.ravel(), np.tile(term_ids, 2), _THRESHOLD
        ):
            row = np.searchsorted(passage_offsets, passage, "right") - 1
            start = offsets[row] + (passage - passage_offsets[row]) * _SEGMENT_TERMS
            passage_terms = terms[
                start : min(start + 2 * _SEGMENT_TERMS, offsets[row + 1])
            ]
            candidates[row, self._item_of[entry]].append(
                (score / _THRESHOLD, passage_terms)
            )
        results: list[list[Leak]] = [[] for _ in range(len(texts))]
        for (row, item), hits in candidates.items():
            scores, passage_terms = zip(*hits)
            results[row] += self._verify(
                item, max(scores), np.concatenate(passage_terms)
            )
        return results

    def _verify(
        self, item: int, score: float, passage_terms: np.ndarray
    ) -> Iterator[Leak]:
        matches = np.isin(
            self._terms[self._offsets[item] : self._offsets[item + 1]], passage_terms
        )
        covered = np.convolve(matches, np.ones(_TERM_WORDS, bool))
        parts = np.split(covered, [self._question_words[item]])
        question_overlap, answer_overlap = (
            part.sum() / max(len(part), 1) for part in parts
        )
        if covered.sum() >= (
            LEAST_WORDS if question_overlap >= QUESTION_SHARE else EXCERPT_WORDS
        ):
            yield Leak(self._ids[item], score, question_overlap, answer_overlap)
