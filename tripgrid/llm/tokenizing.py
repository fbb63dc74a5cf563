"""Tokenization of documents into pieces that fit the training sequence length."""

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripgrid.llm import arrays
from tripgrid.llm.batches import map_text_batches, named, sanitize_text
from tripgrid.scaling.ragged import (
    offsets_from_counts,
    group_ids_from_offsets,
    concat_ranges,
)

TOKEN_BYTES = 4
MAX_CACHE_BYTES = 64 << 20

_CACHE_BYTES_PER_SLOT = 12
_WORDS_PER_CALL = 256
# The tokenizer uses about 400 bytes per token in a call, so longer words are encoded in parts.
_PART_LENGTH, _CUT_CONTEXT = 16_384, 64
_POSSIBLE_CUT = re.compile(r"\d|[^\W\d_](?=[\W\d_])")
_PROBE = "One  two,\nthree's\t4 5 <x> é. "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``max_length`` ids.

    Returns ``key``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian unsigned 32-bit integers). A null or empty text yields one
    piece containing only ``end_id``. Duplicate rows and rows with a null id are processed normally.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    encoder = Encoder(tokenizer_file)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts = (np.diff(offsets) - 1) // max_length + 1
        row = group_ids_from_offsets(offsets_from_counts(counts))
        piece = concat_ranges(0, counts)
        pieces = arrays.binary_column(
            ids, np.append(offsets[row] + piece * max_length, len(ids))
        )
        return {"key": batch["key"].take(row), "piece": piece, "token_ids": pieces}

    texts = docs.select(named(key).alias("key"), sanitize_text(text).alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, piece int, token_ids binary"
    return map_text_batches(texts, tokenize_batch, schema).select(
        F.col("key").alias(key),
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        (F.octet_length("token_ids") / TOKEN_BYTES).cast("long").alias("length"),
        "token_ids",
    )


class Encoder:
    """Encodes a batch of texts into token ids and per-text offsets.

    A tokenizer that discards whitespace encodes each word independently. In that case only uncached
    words are tokenized, and their ids are cached until the cache exceeds ``max_cache_bytes``.
    """

    def __init__(
        self, tokenizer_file: str, max_cache_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _PROBE.split() for token in self._ids_of(word)
        ]
        self._by_word = per_word_ids == self._ids_of(_PROBE)
        self._max_cache_bytes = max_cache_bytes
        self._words = self._ids = self._slots = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encoded = [
                np.array(self._ids_of(text), "<u4") for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), offsets_from_counts(
                [len(ids) for ids in encoded]
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.values.dictionary_encode()
        data, offsets = arrays.to_utf8_buffers(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return data.view("<u4"), offsets[words.offsets.to_numpy()] // TOKEN_BYTES

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding any cache misses.

        Cached words are looked up by hash, then compared by value to detect collisions.
        """
        if (
            self._slots is None
            or self._words.nbytes + self._ids.nbytes > self._max_cache_bytes
        ):
            self._words, self._ids = _AppendOnlyColumn(pa.string()), _AppendOnlyColumn(
                pa.binary()
            )
            self._slots = np.zeros(
                self._max_cache_bytes // _CACHE_BYTES_PER_SLOT + 1, np.int32
            )
        slots = arrays.text_hashes(words) % len(self._slots)
        indices = self._slots[slots]
        is_miss = np.asarray(pc.not_equal(self._words.take(indices), words), bool)
        misses = words.filter(is_miss)
        self._slots[slots[is_miss]] = indices[is_miss] = len(self._words) + np.arange(
            len(misses)
        )
        self._words.extend(misses)
        for start in range(0, len(misses), _WORDS_PER_CALL):
            self._ids.extend(
                self._encode_words(misses[start : start + _WORDS_PER_CALL])
            )
        return self._ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if words.nbytes > _PART_LENGTH:
            return pa.array(map(self._encode_in_parts, words.to_pylist()), pa.binary())
        encoded = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return arrays.binary_column(np.array(encoded.ids, "<u4"), offsets)

    def _encode_in_parts(self, word: str) -> bytes:
        return b"".join(
            np.array(self._ids_of(part), "<u4").data for part in self._parts(word)
        )

    def _parts(self, word: str) -> Iterator[str]:
        """Split a whitespace-free string, only at boundaries where the tokenizer also splits."""
        start = split = 0
        while match := _POSSIBLE_CUT.search(word, split + _PART_LENGTH):
            split = match.end()
            left, right = (
                word[split - _CUT_CONTEXT : split],
                word[split : split + _CUT_CONTEXT],
            )
            tokenize_fns = self._splits_of, self._ids_of
            if all(fn(left + right) == fn(left) + fn(right) for fn in tokenize_fns):
                yield word[start:split]
                start = split
        yield word[start:]

    def _splits_of(self, text: str) -> list[str]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class _AppendOnlyColumn:
    """A string or binary column that grows without copying. Initialized with one empty value."""

    def __init__(self, kind: pa.DataType) -> None:
        self._kind = kind
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.to_utf8_buffers(values)
        self._offsets.extend((len(self._data) + offsets[1:]).tolist())
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(self._kind, len(self), buffers).take(indices)
