"""Byte-level BPE token counting with a compiled transducer, without materializing tokens.

Texts are split into short chunks that are processed in parallel. Each chunk yields a transition map
from its entry state to its exit state and the number of tokens emitted. A parallel prefix scan
composes the maps, so one huge text is counted as fast as many small ones.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from tripgrid.llm import arrays
from tripgrid.llm.batches import with_text_columns
from tripgrid.llm.bpe_transducer import (
    END,
    OPENS_PIECE,
    START_STATE,
    CountingTransducer,
    MergeRules,
)
from tripgrid.scaling.ragged import (
    group_sums,
    offsets_from_counts,
    concat_ranges,
    run_offsets,
)

CHUNK_BYTES = 64
MAX_STATES = 150_000

_UNKNOWN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# Suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that a byte-level vocabulary maps to themselves. The rest are mapped starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def with_token_count(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add an ``output`` column with each text's full token count, matching ``tokenizers``.

    No BOS or EOS token is added, and a literal special token in a text counts as one token. Null
    and empty texts have zero tokens. Raises ``ValueError`` if the file is not plain byte-level BPE.
    """
    counter = TokenCounter(tokenizer_file)
    return with_text_columns(
        docs, text, lambda texts: {output: counter(texts)}, f"{output} long"
    )


class TokenCounter:
    """Counts tokens in batches of texts. Rebuilds its transducer once it exceeds ``max_states``."""

    def __init__(
        self,
        tokenizer_file: str,
        chunk_bytes: int = CHUNK_BYTES,
        max_states: int = MAX_STATES,
    ) -> None:
        tokenizer = json.loads(Path(tokenizer_file).read_bytes())
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]), key=len
        )
        self._special = "|".join(map(re.escape, reversed(special_tokens))) or r"[^\s\S]"
        self._machine = CountingTransducer(
            MergeRules(_parse_merges(tokenizer["model"]))
        )
        self._classes = np.zeros(arrays.CODE_POINTS, np.uint8)
        self._chunk_bytes = chunk_bytes
        self._max_states = max_states

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self._machine.state_count > self._max_states:
            self._machine = CountingTransducer(self._machine.rules)
        parts = pc.split_pattern_regex(texts, self._special)
        offsets = parts.offsets.to_numpy()
        return group_sums(self._count(parts.values), offsets) + np.diff(offsets) - 1

    def _count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = arrays.to_utf8_buffers(texts)
        code_points, char_offsets = arrays.code_points(texts)
        is_piece_start = np.zeros(len(data), bool)
        is_piece_start[data >> 6 != 0b10] = _piece_starts(
            code_points, self._classify(code_points), char_offsets
        )
        lengths = np.diff(offsets)
        chunk_offsets = offsets_from_counts(lengths // self._chunk_bytes + 1)
        symbols = np.full((chunk_offsets[-1], self._chunk_bytes), END, np.int16)
        positions = concat_ranges(chunk_offsets[:-1] * self._chunk_bytes, lengths)
        symbols.ravel()[positions] = data + is_piece_start * np.int16(OPENS_PIECE)
        cumulative_counts = _cumulative_token_counts(
            *_chunk_transitions(self._machine, symbols)
        )
        return np.diff(np.append(0, cumulative_counts)[chunk_offsets])

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Uncached code points are classified with ``tokenizers`` regexes to match that library's
        Unicode version.
        """
        classes = self._classes[code_points]
        if classes.all():
            return classes
        uncached = np.unique(code_points[classes == _UNKNOWN])
        self._classes[uncached] = _OTHER
        for char_class, pattern in _CLASS_PATTERNS.items():
            class_filter = normalizers.Replace(Regex(f"[^{pattern}]"), "")
            matching_chars = class_filter.normalize_str("".join(map(chr, uncached)))
            self._classes[list(map(ord, matching_chars))] = char_class
        return self._classes[code_points]


def _piece_starts(
    code_points: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer starts a new piece.

    Each boundary depends on only a few neighbouring characters, so no state is needed.
    """
    size = len(code_points)
    lookahead = max(map(len, _CONTRACTIONS)) + 1
    same_text = np.zeros(size + lookahead, bool)
    same_text[:size] = True
    same_text[offsets] = False
    starts = ~same_text
    starts[1:size] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a plain space, it
    # becomes part of the next piece.
    is_space = classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & same_text[1:size]
    starts[: len(is_last_space)] |= is_last_space
    starts[1:size] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:size])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[same_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts[:size]


def _chunk_transitions(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each chunk's entry states to the next chunk's entry index and the emitted token count.

    Entry 0 is the start state. The previous chunk's exit states are added as entries until a fixed
    point is reached. The transducer's state mostly depends on recent input, so there are few
    entries. Only its phase within a repeating pattern persists, so a new state is evaluated on all
    duplicates of a chunk at once.
    """
    entries = []
    exits = []
    counts = []
    canonical = _first_duplicate_indices(chunks)
    pending = np.full(len(chunks), START_STATE, np.int32)
    while pending.any():
        active = np.flatnonzero(pending)
        exit_states, emitted = np.zeros((2, len(chunks)), np.int32)
        exit_states[active], emitted[active] = transducer.run(
            chunks[active].T.copy(), pending[active]
        )
        entries.append(pending)
        exits.append(exit_states)
        counts.append(emitted)
        pending = np.roll(exit_states, 1)
        pending[(pending == entries).any(axis=0)] = 0
        shared_states = np.zeros_like(pending)
        np.maximum.at(shared_states, canonical, pending)
        should_propagate = (pending == 0) & (shared_states[canonical] != entries).all(
            axis=0
        )
        pending[should_propagate] = shared_states[canonical[should_propagate]]
    next_entries = np.roll(entries, -1, axis=1)
    transitions = [
        (next_entries == exit_states).argmax(axis=0) for exit_states in exits
    ]
    return np.array(transitions), np.array(counts, np.int64)


def _first_duplicate_indices(chunks: np.ndarray) -> np.ndarray:
    """Return the index of each chunk's first duplicate within a periodic run, or its own index."""
    factors = arrays.mix64(np.arange(chunks.shape[1], dtype=np.uint64))
    hashes = np.einsum("ij,j", chunks.view(np.uint16), factors)
    order = np.argsort(hashes, kind="stable")
    indices = np.arange(len(chunks))
    periods = np.zeros_like(indices)
    periods[order[1:]] = np.diff(order) * (np.diff(hashes[order]) == 0)
    index_in_run = concat_ranges(0, np.diff(run_offsets(periods)))
    return indices - index_in_run // np.maximum(periods, 1) * periods


def _cumulative_token_counts(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, using a stride-doubling prefix scan."""
    stride = 1
    while stride < transitions.shape[1]:
        prefix = transitions[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], prefix, 0
        )
        transitions[:, stride:] = np.take_along_axis(transitions[:, stride:], prefix, 0)
        stride *= 2
    return counts[0]


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [tokenizer["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(model.get, options)
    for token in tokenizer["added_tokens"]:
        unsupported += token["single_word"], token["lstrip"], token["rstrip"]
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return uses_regex and "merges" in model and not any(unsupported)


def _parse_merges(model: dict) -> list[tuple[bytes, ...]]:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_map = dict(enumerate(remapped_bytes, 0x100))
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return [
        tuple(part.translate(byte_map).encode("latin-1") for part in pair)
        for pair in pairs
    ]
