"""Tests for document chunking and lossless sequence packing."""

import math
from collections import Counter
from itertools import combinations, permutations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tripgrid.llm import tokenizing
from tripgrid.llm.bin_search import best_fit_decreasing, exchange_until_converged
from tripgrid.llm.packing import assemble_sequences, pack_pieces
from tripgrid.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, tokenizer_file
from tripgrid.llm.tokenizing import Encoder, tokenize_into_pieces


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert len(bins) == 3
    assert sorted(map(sorted, exchange_until_converged(bins, 10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=25))
def test_local_search_preserves_items_and_reaches_local_optimum(lengths):
    bins = exchange_until_converged([[length] for length in lengths], 30)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(sum(items) <= 30 for items in bins)
    for target_bin, source_bin in permutations(bins, 2):
        for num_removed, num_added in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            swaps = product(
                combinations(target_bin, num_removed),
                combinations(source_bin, num_added),
            )
            gains = (sum(added) - sum(removed) for removed, added in swaps)
            assert sum(target_bin) < sum(source_bin) or not any(
                0 < g <= 30 - sum(target_bin) for g in gains
            )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_cached_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = Random(8)
    encoder = Encoder(tokenizer_file(name), max_cache_bytes=8_000)
    fragments = [*"  \n\x0b\x1c ́İΣ1.é😀", "'s", "The", "word", "<|endoftext|>"]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(20)
        ]
        token_ids, offsets = encoder(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_chunked_encoding_of_long_text_without_spaces_matches_reference(monkeypatch):
    monkeypatch.setattr(tokenizing, "_PART_LENGTH", 70)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    rng = Random(9)
    fragments = [
        *"İΣ12½._'é漢。😀e\N{COMBINING ACUTE ACCENT}",
        "'s",
        "'ll",
        "The",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=100_000)),
        "a" * 1000,
        "two 12345 words",
        "",
    ]
    token_ids, offsets = Encoder(tokenizer_path)(pa.array(texts))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_packed_sequences_round_trip_all_documents(spark):
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    max_length = 4096
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_edge_case_df(spark), tokenizer_path, max_length, end_id=1
        ),
        max_length,
    )
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "token_ids"))
    )
    actual = Counter(
        (
            doc_id,
            piece_index,
            start,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for doc_id, piece_index, start, length, sequence_id, offset in rows_of(
            packed_df.drop("token_ids")
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            expected[
                doc_id,
                piece_index,
                start,
                token_ids[start : start + max_length].tobytes(),
            ] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == 4 * max_length


def test_splits_only_documents_exceeding_max_length(spark):
    docs_df = make_docs_df(spark, ["a a a", "a a a a"])
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_file(PACKING_TOKENIZER), 4, end_id=1
    )
    assert rows_of(pieces_df.drop("token_ids")) == [
        (0, 0, 0, 4),
        (1, 0, 0, 4),
        (1, 1, 4, 1),
    ]


def test_packing_is_contiguous_with_about_one_extra_sequence_per_group(
    spark, any_scale
):
    rng = Random(9)
    lengths = [rng.randint(1, 60) for _ in range(3000)] + [25] * 1500
    pieces_df = make_df(
        spark, [(length,) for length in [*lengths, None, -1, 101]], "length long"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "group"),
        100,
        pieces_per_group=1000,
    )
    sequence_lengths = Counter()
    unassigned_lengths = set()
    for length, sequence_id, offset in rows_of(
        packed_df.select("length", "sequence_id", "offset").orderBy("offset")
    ):
        if sequence_id is None:
            unassigned_lengths.add(length)
        else:
            assert offset == sequence_lengths[sequence_id]
            sequence_lengths[sequence_id] += length
    assert unassigned_lengths == {None, -1, 101}
    assert (sequence_lengths.total(), max(sequence_lengths.values())) == (
        sum(lengths),
        100,
    )
    assert len(sequence_lengths) <= math.ceil(sum(lengths) / 100) + 5


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_into_pieces(
        make_docs_df(spark, []), tokenizer_file(PACKING_TOKENIZER), 8, end_id=1
    )
    assert pack_pieces(pieces_df, 8).count() == 0
