"""Tests comparing the compiled BPE transducer's token counts with the tokenizers library."""

from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tripgrid.llm.bpe_transducer import CountingTransducer
from tripgrid.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, tokenizer_file
from tripgrid.llm.token_counts import TokenCounter, with_token_count

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85 '1½.é漢😀sdmt",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))


@pytest.fixture(scope="module", params=[3, 64])
def counter(request) -> TokenCounter:
    return TokenCounter(
        tokenizer_file(COUNTING_TOKENIZER), request.param, max_states=5_000
    )


def counts(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_library_for_arbitrary_text(library, counter, texts):
    assert counter(pa.array(texts)).tolist() == counts(library, texts)


def test_counts_match_library_for_concatenated_random_tokens(library, counter):
    rng = Random(7)
    texts = [library.decode(rng.choices(range(50_256), k=20)) for _ in range(150)]
    texts += [text.replace(" ", "") for text in texts]
    assert counter(pa.array(texts)).tolist() == counts(library, texts)


def test_state_propagates_across_chunk_boundaries(library, counter):
    units = ("a", "-", "=", "0", "ab", "ÃÂ", " ", "\n", "█")
    texts = [unit * repeats for unit in units for repeats in (63, 64, 65, 1001)]
    assert counter(pa.array(texts)).tolist() == counts(library, texts)


@pytest.mark.parametrize("unit", ["-", "0", "a", "=-", "█", "ÃÂ", "━"])
def test_long_repeating_pattern_needs_few_passes_at_any_offset(library, counter, unit):
    texts = [prefix + unit * 30_000 + "." for prefix in ("", "x", "word ")]
    with patch.object(
        CountingTransducer, "run", autospec=True, side_effect=CountingTransducer.run
    ) as mock_run:
        assert counter(pa.array(texts)).tolist() == counts(library, texts)
    assert mock_run.call_count < 250


def test_edge_case_rows_are_counted_without_truncation(spark, library):
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER)
    counts_df = with_token_count(
        with_conflicting_columns(make_edge_case_df(spark), "n_tokens"), tokenizer_path
    )
    expected = [
        (doc_id, *counts(library, [text or ""]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert with_token_count(make_docs_df(spark, []), tokenizer_path).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_file(PACKING_TOKENIZER))
