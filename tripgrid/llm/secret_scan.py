"""Secret detection using regex patterns and token efficiency.

A vocabulary trained on natural language encodes words and names in few tokens, but needs about two
tokens for every three characters of a random string. This detects keys of any format. Digests and
identifiers look just as random but are not secrets, so an allowlist filters them out first.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from tripgrid.llm import arrays
from tripgrid.llm.spans import PLACEHOLDER, Span, redact, with_spans

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

MAX_CHARACTERS_PER_TOKEN = 1.8
MIN_RANDOM_LENGTH = 16

_PATTERNS = {
    "assign": (
        r"(?i)(?:password|passwd|secret|token|api_?key)"
        r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_MIN_ASSIGNED_LENGTH = 6
_MIN_DISTINCT_CHARACTERS = 6

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_IS_KEY_BYTE = np.array(
    [byte < 128 and (chr(byte).isalnum() or byte in b"+/_-") for byte in range(256)]
)

# Non-secret formats (matched in full), and prefixes that indicate a digest or public identifier.
_ALLOWLIST_FORMATS = {
    "digest": r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|(?:[0-9a-f]{32}){2,4}))",
    "integrity hash": r"sha(?:1|256|384|512)-.*",
    "content id": r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "uuid": r"(?i:(?:[a-z]*[_/-])*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}/?)",
    "ulid": r"0[0-9A-HJKMNP-TV-Z]{25}",
    "timestamp": r"[0-9-]+T[0-9]+Z?",
    "words and numbers": r"(?:(?:[A-Z]?[a-z]{0,23}|[A-Z]{1,23})[0-9]*(?:[+/_-]+|$))+",
    "snake case": r"(?:[a-z0-9]{1,10}_){2,}[a-z0-9]{1,10}",
    "gene sequence": r"[ACGTUN]+|[acgtun]+",
    "camel case": r"_*(?:[a-z]+|[A-Z]{1,5})?(?:[A-Z]{1,5}[a-z]{2,}[0-9]{0,3})+[A-Z]{0,5}",
}
_ALLOWLIST_PATTERN = "^(?:" + "|".join(_ALLOWLIST_FORMATS.values()) + ")$"
_ALLOWLIST_PREFIX = re.compile(
    r"(?i)(?<![a-z])(?:md5|sha-?\d+|sha\d+sum|checksum|digest|commit|etag|[gu]uid|base64)\W{1,4}$"
)
_PREFIX_LENGTH = 20


def with_secrets(
    docs: DataFrame,
    vocabulary: str,
    *,
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` column of secret spans, sorted by start and then by ``KINDS`` order.

    ``assign`` is a password, secret, token or API key with a value of 6 or more characters,
    ``access`` a cloud access key id and ``hex`` a run of 24 or more lowercase hexadecimal digits.
    ``random`` is any string of 16 or more key characters that is not covered by another kind and
    has low token efficiency under the tiktoken rank file ``vocabulary``. Null and empty texts have
    no spans.
    """
    return with_spans(
        docs, _SecretFinder(vocabulary, max_characters_per_token), text, output
    )


def redact_secrets(
    docs: DataFrame,
    vocabulary: str,
    *,
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the secrets detected by ``with_secrets``, preserving all rows and null texts."""
    return redact(
        docs, _SecretFinder(vocabulary, max_characters_per_token), text, placeholder
    )


class _SecretFinder:
    def __init__(self, vocabulary: str, max_characters_per_token: float) -> None:
        lines = map(bytes.split, Path(vocabulary).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._limit = max_characters_per_token

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, span in (
            *_find_pattern_spans(texts),
            *self._by_token_efficiency(texts),
        ):
            spans_by_row[row].append(span)
        return [list(_sort_and_filter_spans(spans)) for spans in spans_by_row]

    def _by_token_efficiency(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        data, offsets = arrays.to_utf8_buffers(texts)
        runs = arrays.spans_from_mask(_IS_KEY_BYTE[data], data, offsets)
        is_long = runs.ends - runs.starts >= MIN_RANDOM_LENGTH
        strings = runs._replace(
            starts=runs.starts[is_long], ends=runs.ends[is_long]
        ).strings()
        is_candidate = pc.invert(pc.match_substring_regex(strings, _ALLOWLIST_PATTERN))
        starts = runs.starts[is_long][np.asarray(is_candidate, bool)]
        rows = np.searchsorted(offsets, starts, "right") - 1
        continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        for candidate, start, row in zip(
            strings.filter(is_candidate).to_pylist(), starts, rows
        ):
            prefix = data[max(offsets[row], start - _PREFIX_LENGTH) : start].tobytes()
            if _ALLOWLIST_PREFIX.search(prefix.decode(errors="ignore")):
                continue
            if self._looks_random(candidate):
                lo, hi = np.searchsorted(continuation_bytes, [offsets[row], start])
                char_start = int(start - offsets[row] - (hi - lo))
                yield row, Span("random", char_start, char_start + len(candidate))

    def _looks_random(self, candidate: str) -> bool:
        """Return whether the candidate has enough distinct characters and low token efficiency.

        A string that repeats a few characters may also need many tokens, but cannot be a secret.
        """
        if len(set(candidate)) < _MIN_DISTINCT_CHARACTERS:
            return False
        return len(candidate) <= self._limit * len(
            self._encoding.encode_ordinary(candidate)
        )


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield the row and span of each regex match, using Arrow to prefilter matching texts."""
    for kind, pattern in _PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_LENGTH:
                    yield row, Span(kind, *match.span())


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    """Sort spans, dropping ``random`` spans that are contained in a span of another kind."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind != "random" or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)
