"""Vectorised extraction of characters, words and word n-grams from text batches into flat arrays.

Each flat array is paired with ``offsets``: the items of text ``i`` are ``offsets[i]:offsets[i + 1]``.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.scaling.ragged import group_sums, offsets_from_counts, concat_ranges

CODE_POINTS = 0x110000

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Non-ASCII word separators: Latin-1 symbols, general punctuation and ideographic punctuation.
_UNICODE_SEPARATOR_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{FEFF}]"
)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def lookup_hashes(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``hashes`` found in ``sorted_keys`` and their positions in it.

    A bitmap of the low bits filters out most misses before the binary search.
    """
    low_mask = (16 << len(sorted_keys).bit_length()) - 1
    occupied = np.zeros(low_mask + 1, bool)
    occupied[sorted_keys & low_mask] = True
    candidates = np.flatnonzero(occupied[hashes & low_mask])
    positions = np.minimum(
        np.searchsorted(sorted_keys, hashes[candidates]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _HASH_INCREMENT
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of non-null string or binary values."""
    offsets = offsets_from_counts(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offset_buffer, np.int64)[texts.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group's items into a single Arrow binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of non-null texts."""
    utf32_bytes = str(to_utf8_buffers(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), offsets_from_counts(
        pc.utf8_length(texts).to_numpy()
    )


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables."""
    return np.arange(CODE_POINTS, dtype="<u4").view("<U1")


class ByteSpans(NamedTuple):
    """Byte ranges within ``data``, such as words or lines, grouped by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, counts)
        byte_offsets = 8 * concat_ranges(1, counts)
        tail_blocks = blocks[self.starts[span_ids] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        hashes[long_spans] += group_sums(
            mix64(tail_blocks ^ mix64(byte_offsets.view(np.uint64))),
            offsets_from_counts(counts),
        )
        return mix64(hashes + lengths.view(np.uint64))

    def strings(self) -> pa.Array:
        """Return the spans as an Arrow string array."""
        lengths = self.ends - self.starts
        packed = self.data[concat_ranges(self.starts, lengths)]
        return binary_column(packed, offsets_from_counts(lengths)).view(pa.string())


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Compute one 64-bit hash per text."""
    data, offsets = to_utf8_buffers(texts)
    return ByteSpans(data, offsets[:-1], offsets[1:], np.arange(len(offsets))).hashes()


def spans_from_mask(
    mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> ByteSpans:
    """Return the maximal contiguous byte spans within each text where ``mask`` is true."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(mask & is_boundary[:-1])
    ends = np.flatnonzero(mask & is_boundary[1:]) + 1
    return ByteSpans(data, starts, ends, np.searchsorted(starts, offsets))


def split_on_whitespace(texts: pa.Array) -> ByteSpans:
    """Split each text on ASCII whitespace."""
    data, offsets = to_utf8_buffers(texts)
    return spans_from_mask(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), data, offsets
    )


def split_normalized_words(texts: pa.Array) -> ByteSpans:
    """Split each text into lowercase words, dropping punctuation."""
    data, offsets = to_utf8_buffers(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, " "
        )
    )
    return spans_from_mask(_IS_WORD_BYTE[data], data, offsets)


def hash_word_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word n-gram. Texts shorter than ``n`` words yield one hash, or none if empty."""
    lengths = np.diff(offsets)
    # Zero-pad each text so that a short text fills one window and no window spans two texts.
    starts = offsets[:-1] + n * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + n * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes
    ngrams = padded[:-n].copy()
    for shift in range(1, n):
        ngrams *= _HASH_INCREMENT
        ngrams += padded[shift : shift - n]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    return mix64(ngrams[concat_ranges(starts, counts)]), offsets_from_counts(counts)


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values, with their counts and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return values[bounds[:-1]], np.diff(bounds), np.searchsorted(bounds, offsets)
