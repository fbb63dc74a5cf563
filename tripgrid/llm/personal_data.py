"""Personal data (PII) detection by anchor expansion.

A single Aho-Corasick pass finds all anchors: at signs, URL schemes, context keywords and number
prefixes. A parser for each kind then expands its anchor and validates the match. Parsers never
rescan consumed text, so runtime is linear even on adversarial input.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from string import digits, hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tripgrid.llm.spans import PLACEHOLDER, Span, redact, with_spans

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Latin, Greek and Cyrillic letters only. Scripts without spaces would match entire sentences.
_LETTER_RANGES = r"A-Za-zÀ-ÖØ-öø-\u024F\u0388-\u04FF"
_KEYWORD_SEPARATOR = r"(?i:\.?\s{0,3}(?:number|no\.?|nr\.?|is)?[\s:#=]{0,4})"


@dataclass(frozen=True)
class _Parser:
    """Rules for parsing one kind of personal data around an anchor.

    ``rightwards`` is a regex matched from the start of the anchor. ``leftwards``, if set, is a
    character class that must extend the match left by one or more characters. If the regex has a
    capture group, the group is the value and the anchor only provides context. With ``in_groups``,
    the value has space-separated groups and may overmatch, so trailing groups are dropped until it
    is valid.
    """

    anchors: Iterable[str]
    rightwards: str
    valid: Callable[[str], bool] = bool
    leftwards: str = ""
    in_groups: bool = False


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(value: str) -> bool:
    reversed_digits = _digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall("[^:]+", value)) >= 3 and bool(_digits(value))


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    return not re.match(r"000|666|9|...00|.{5}0000", re.sub("[ -]", "", value))


def _case_variants(*words: str) -> list[str]:
    return [
        case(word)
        for word in words
        for case in (str, str.upper, str.capitalize, str.title)
    ]


def _string_combinations(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


_PARSERS = {
    "email": _Parser(
        ["@"], r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", leftwards=_EMAIL_LOCAL_CHAR
    ),
    "ip": _Parser(
        _string_combinations(".", digits), r"(?:\.[0-9]+){3}", _is_ipv4, "[0-9]"
    ),
    "card": _Parser(
        _string_combinations(digits, ["", " ", "-"], digits),
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
    ),
    "phone": _Parser(
        _string_combinations("+", digits),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: 8 <= len(_digits(v)) <= 15,
    ),
    "international_email": _Parser(
        ["@"],
        rf"@[{_LETTER_RANGES}0-9-]+(?:\.[{_LETTER_RANGES}0-9-]+)+",
        lambda value: not value.isascii(),
        rf"[{_LETTER_RANGES}0-9._%+-]",
    ),
    "masked_email": _Parser(
        _string_combinations(["", " "], _case_variants("[at]", "(at)", "{at}")),
        r"(?ai) ?.at. ?[a-z0-9-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]+)+",
        leftwards=_EMAIL_LOCAL_CHAR,
    ),
    "url_login": _Parser(["://"], r"://([^\s/@:]{1,256}:[^\s/@]{1,256})@"),
    "ipv6": _Parser(
        _string_combinations(":", hexdigits + ":"),
        r"(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        "[0-9A-Fa-f]",
    ),
    "local_phone": _Parser(
        _case_variants("tel", "tél", "phone", "mobile", "fax"),
        rf"(?i:\b(?:t[eé]l(?:[eé]phone|efon|éfono)?|phone|mobile|fax)){_KEYWORD_SEPARATOR}"
        r"(\(?[0-9][ ()./0-9-]{5,22}[0-9])",
        lambda value: 7 <= len(_digits(value)) <= 15,
    ),
    "street_address": _Parser(
        _case_variants("address", "adresse", "anschrift", "dirección", "lives at"),
        rf"\b[\w ]{{7,9}}\b{_KEYWORD_SEPARATOR}("
        r"[0-9]{1,5}[A-Za-z]?,? (?:(?:rue|avenue) (?:d[eu]s? )?(?:la )?)?"
        r"[A-ZÀ-Ý][\w'-]+(?: [A-ZÀ-Ý][\w'-]+){0,3}"
        r"|(?:[A-ZÀ-Ý][\w'.-]+ ){1,3}[0-9]{1,4}[a-z]?\b)",
    ),
    "iban": _Parser(
        _case_variants("iban"),
        rf"\b\w{{4}}{_KEYWORD_SEPARATOR}"
        r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)",
        _is_iban,
        in_groups=True,
    ),
    "account": _Parser(
        _case_variants("account", "acct", "konto", "compte", "cuenta"),
        rf"\b[A-Za-z]{{4,11}}{_KEYWORD_SEPARATOR}([0-9](?:[ -]?[0-9]){{7,19}})(?![0-9])",
    ),
    "national_id": _Parser(
        _case_variants("ssn", "social security"),
        rf"\b(?i:ssn|social security){_KEYWORD_SEPARATOR}([0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}})\b",
        _is_social_security_number,
    ),
}
KINDS = tuple(_PARSERS)


def with_personal_data(
    docs: DataFrame, *, text: str = "text", output: str = "personal_data"
) -> DataFrame:
    """Add an ``output`` column of personal data spans, sorted in ``KINDS`` order, then by start.

    ``BASE_KINDS`` need no context keyword: email addresses, IPv4 addresses, card numbers of 16 to
    19 digits that pass the Luhn check, and phone numbers of 8 to 15 digits after a plus sign. Spans
    of the same kind are leftmost, non-overlapping matches, and substrings of an invalid match are
    not retried. Null and empty texts have no spans.
    """
    return with_spans(docs, _AnchorScanner(), text, output)


def redact_personal_data(
    docs: DataFrame, *, text: str = "text", placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact the spans detected by ``with_personal_data``, preserving all rows and null texts."""
    return redact(docs, _AnchorScanner(), text, placeholder)


class _AnchorScanner:
    def __init__(self) -> None:
        self._rightwards = {
            kind: re.compile(p.rightwards) for kind, p in _PARSERS.items()
        }
        self._leftwards = {
            kind: re.compile(p.leftwards or "(?!)") for kind, p in _PARSERS.items()
        }
        self._anchors = ahocorasick.Automaton()
        for kind, parser in _PARSERS.items():
            for anchor in set(parser.anchors):
                _, kinds = self._anchors.get(anchor, (0, ()))
                self._anchors.add_word(anchor, (len(anchor), (*kinds, kind)))
        self._anchors.make_automaton()

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        return [
            sorted(self._scan(text), key=lambda span: KINDS.index(span.kind))
            for text in texts.to_pylist()
        ]

    def _scan(self, text: str) -> Iterator[Span]:
        cursors: dict[str, int] = defaultdict(int)
        for last_idx, (length, kinds) in self._anchors.iter(text):
            anchor_start = last_idx + 1 - length
            for kind in kinds:
                if anchor_start < cursors[kind]:
                    continue
                if match := self._rightwards[kind].match(text, anchor_start):
                    yield from self._expand(kind, match, cursors)

    def _expand(
        self, kind: str, match: re.Match, cursors: dict[str, int]
    ) -> Iterator[Span]:
        """Extend a match to the left, advance ``cursors[kind]``, and yield the span if valid."""
        text, parser = match.string, _PARSERS[kind]
        start, end = match.span(match.re.groups)
        while start > cursors[kind] and self._leftwards[kind].match(text, start - 1):
            start -= 1
        if parser.leftwards and start == match.start():
            return
        cursors[kind] = end
        while not parser.valid(text[start:end]):
            if not parser.in_groups or (end := text.rfind(" ", start, end)) < 0:
                return
        cursors[kind] = end
        yield Span(kind, start, end)
