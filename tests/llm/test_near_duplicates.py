"""Tests for the Jaccard join and embedding search against brute-force pairwise comparison."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripgrid.llm import jaccard, shingle_lists
from tripgrid.llm.divide_skip import divide_skip
from tripgrid.llm.embedding_dedup import QuantisedVectors, embedding_components
from tripgrid.llm.jaccard import drop_near_duplicates, jaccard_components

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def smallest_ids(rows: list[tuple], edges: list[tuple]) -> list[int | None]:
    component_ids = [None] * len(rows)
    for members in brute_force.connected_components(set(range(len(rows))), edges):
        for member in members:
            component_ids[member] = min(
                {rows[i][0] for i in members} - {None}, default=None
            )
    return component_ids


def brute_force_text_components(
    rows: list[tuple], threshold: str = "0.8", shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    min_similarity = Fraction(threshold)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]
    return [
        (row[0], len(s), component_id)
        for row, s, component_id in zip(rows, shingle_sets, smallest_ids(rows, edges))
    ]


def generate_near_duplicates(rng: Random) -> list[str]:
    """Generate near-duplicates around the threshold, a long edit chain and texts sharing a passage."""
    originals = [generate_text(rng, num_words) for num_words in (30, 60, 100, 100, 400)]
    texts = [
        replace_random_words(rng, text, rng.randint(1, 3))
        for text in originals
        for _ in range(30)
    ]
    texts += [
        " ".join(originals[2].split()[:num_words]) for num_words in range(1, 100, 7)
    ]
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 1))
    passage = generate_text(rng, 80)
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(50)]
    return rng.sample(texts + texts[::9], len(texts))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 19), min_size=1), st.integers(1, 5)),
        min_size=1,
    ),
    st.sets(st.integers(0, 19), min_size=1),
    st.lists(st.integers(1, 15), min_size=20, max_size=20),
    st.integers(0, 8),
)
def test_divide_skip_finds_documents_meeting_overlap_threshold(
    posting_lists, candidate_ids, thresholds, threshold_offset
):
    thresholds, candidate_mask = np.array(thresholds) + threshold_offset, np.isin(
        np.arange(20), list(candidate_ids)
    )
    matches = divide_skip(
        [(sorted(doc_ids), weight) for doc_ids, weight in posting_lists],
        candidate_mask,
        thresholds,
    )
    weights = {
        d: sum(weight for doc_ids, weight in posting_lists if d in doc_ids)
        for d in sorted(candidate_ids)
    }
    assert list(matches) == [
        d for d, weight in weights.items() if weight >= thresholds[d]
    ]


@pytest.mark.parametrize(
    ("threshold", "size", "tile"), [("0.8", 5, 2000), ("0.9", 2, 7)]
)
def test_jaccard_components_match_brute_force(spark, threshold, size, tile):
    rows = list(enumerate(generate_near_duplicates(Random(12))))
    components_df = jaccard_components(
        make_df(spark, rows, DOCS_SCHEMA), float(threshold), size, rows_per_tile=tile
    )
    assert_same_rows(components_df, brute_force_text_components(rows, threshold, size))


def test_components_unchanged_with_small_tiles_hot_shingles_and_no_broadcast(
    spark, at_scale
):
    rows = list(enumerate(generate_near_duplicates(Random(13))))
    with patch.multiple(shingle_lists, POSTINGS_PER_BUCKET=2_000, _SCOUT_EVERY=2):
        components_df = jaccard_components(
            make_df(spark, rows, DOCS_SCHEMA).repartition(3), rows_per_tile=4
        )
    assert_same_rows(components_df, brute_force_text_components(rows))


def test_large_near_duplicate_cluster_has_bounded_edge_count(spark):
    rng, num_docs = Random(14), 3000
    original = generate_text(rng, 150)
    docs_df = make_docs_df(
        spark, [replace_random_words(rng, original, 1) for _ in range(num_docs)]
    )
    with patch.object(
        jaccard, "smallest_ids", wraps=jaccard.smallest_ids
    ) as smallest_ids_spy:
        components_df = jaccard_components(docs_df, rows_per_tile=300)
    assert rows_of(components_df.groupBy("component_id").count()) == [(0, num_docs)]
    assert smallest_ids_spy.call_args.args[1].count() < 4 * num_docs


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        *make_edge_case_rows(),
        (1, ""),
        (-5, " ".join(words)),
        (20, "\t".join(words[:12]).upper()),
        (21, " ".join(words[3:])),
        (22, "É"),
        (23, "é"),
        (24, make_edge_case_rows()[9][1] + " more"),
        (None, "nameless"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA), "n_shingles")
    expected = brute_force_text_components(rows)
    assert {(20, 8, -5), (21, 7, 21), (None, 1, 7), (23, 1, 23)} <= set(expected)
    assert_same_rows(jaccard_components(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(canonical_rows))


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_docs_df(spark, [])).count() == 0
    assert embedding_components(make_df(spark, [], VECTORS_SCHEMA)).count() == 0


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantised_cosine_similarity_is_within_error_bounds(width):
    values = np.random.default_rng(width).standard_t(2, (200, width))
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    quantised = QuantisedVectors(values * np.logspace(-300, 300, 200)[:, None])
    cosines, error_bounds = quantised.estimates(np.arange(200), np.arange(200))
    assert quantised.codes.dtype == np.int8
    assert (np.abs(cosines - unit_vectors @ unit_vectors.T) <= error_bounds).all()
    assert np.median(error_bounds) < 0.15


@pytest.mark.parametrize(("scale", "shard"), [("spark", 4096), ("at_scale", 60)])
def test_embedding_components_match_brute_force(spark, request, scale, shard):
    request.getfixturevalue(scale)
    rng = np.random.default_rng(15)
    values = rng.normal(size=(5, 16))[rng.integers(5, size=700)]
    values += 0.33 * rng.normal(size=values.shape)
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in enumerate(values.tolist())]
    rows += [(-i, rows[1][1], 0) for i in range(1, 30)]
    rows += [rows[2], (None, *rows[3][1:]), (700, [1.0, 2.0], 0), (701, [2.0, 4.0], 0)]
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector, _ in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(unit_vectors), 2)
        if rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= 0.93
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows += [(800 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [(900, [1.0, 2.0], None), (901, [1.0, 2.0], None)]
    degrees = Counter(i for edge in edges for i in edge)
    component_ids = smallest_ids(rows, edges)
    expected = [
        (row[0], degrees[i], component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "kept", "vector"
    )
    assert_same_rows(
        embedding_components(embeddings_df, vectors_per_shard=shard), expected
    )
