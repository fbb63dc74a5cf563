"""Tests for the array helpers and for applying batch kernels to text columns."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import plan_of, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_docs_df,
    with_conflicting_columns,
)
from tripgrid.llm import arrays
from tripgrid.llm.batches import bounded_slices, with_text_columns


def lengths(texts: pa.Array) -> dict:
    return {"size": [len(text) for text in texts.to_pylist()]}


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab\x00é \n\x1c", "longer.than.8"])).map("".join)
    )
)
def test_ngram_hashes_match_iff_words_match(texts):
    words = arrays.split_on_whitespace(pa.array(["skipped", *texts])[1:])
    hashes, offsets = arrays.hash_word_ngrams(words.hashes(), words.offsets, 3)
    ngram_hash_pairs = set()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        tokens = re.findall("[^ \n]+", text)
        ngrams = [
            tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
        ]
        ngram_hash_pairs |= set(zip(ngrams, hashes[start:end], strict=True))
    assert (
        len(ngram_hash_pairs)
        == len({ngram for ngram, _ in ngram_hash_pairs})
        == len({h for _, h in ngram_hash_pairs})
    )


def test_word_normalization_ignores_case_and_punctuation():
    words = arrays.split_normalized_words(pa.array(["Ça va, «DON’T»—42?", "", "x"]))
    assert words.strings().to_pylist() == ["ça", "va", "don", "t", "42", "x"]
    assert words.offsets.tolist() == [0, 5, 5, 6]


def test_limits_batch_size_without_splitting_texts():
    texts = pa.array(["aa", "bb", "a long text", "", "c"])
    assert list(bounded_slices(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_kernel_runs_once_and_overwrites_only_its_output_columns(spark):
    docs_df = with_conflicting_columns(make_docs_df(spark, ["abc", None]), "SIZE")
    result_df = with_text_columns(docs_df, "text", lengths, "size long").filter(
        "size > 1 OR size = 0"
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "size"]
    assert rows_of(result_df.select("text", "size")) == [("abc", 3), (None, 0)]
    assert plan_of(result_df).count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan_of(result_df)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # Synthetic input containing an invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        with_text_columns(docs_df, "text", lengths, "size long")
        .select("size")
        .first()
        .size
        == 3
    )
