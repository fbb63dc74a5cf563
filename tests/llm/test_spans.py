"""Tests for secret and PII detection against reference regular expressions.

Every credential, address and number in this file is synthetic.
"""

import re
import string
import time
from random import Random

import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tripgrid.llm import personal_data, secret_scan
from tripgrid.llm.queries import SECRET_VOCABULARY, tokenizer_file


def passes_luhn(digits: str) -> bool:
    doubled = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
    "international_email": (
        r"[\w.%+-]+@[\w-]+(\.[\w-]+)+",
        lambda match: not match[0].isascii(),
    ),
}


def find_spans_by_rules(text: str, rules: dict) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def generate_fuzz_texts(fragments: list[str]) -> list[str]:
    rng = Random(5)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(4000)]


def secrets(docs):
    return secret_scan.with_secrets(
        docs, tokenizer_file(SECRET_VOCABULARY), output="found"
    )


def people(docs):
    return personal_data.with_personal_data(docs, output="found")


def without_secrets(docs):
    return secret_scan.redact_secrets(docs, tokenizer_file(SECRET_VOCABULARY))


def collect_spans(spark, detector, texts: list[str]) -> list[list[tuple]]:
    spans_by_id = dict(
        rows_of(detector(make_docs_df(spark, texts)).select("doc_id", "found"))
    )
    return [
        [tuple(span.values()) for span in spans_by_id[doc_id]]
        for doc_id in range(len(texts))
    ]


def collect_span_values(spark, detector, texts) -> dict[str, list[tuple]]:
    text_spans = zip(texts, collect_spans(spark, detector, list(texts)))
    return {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in text_spans
    }


def test_pattern_based_secrets_match_reference_regexes(spark):
    fragments = [*"=:\"' é😀\n", "Token", "API_key", "ſecret", "passwd="]
    fragments += ["AKIA", "Q7" * 5, "0a1b2c3d" * 2]
    texts = [*generate_fuzz_texts(fragments), f"{LONG_TEXT} token=abcdef"]
    expected = [
        sorted(find_spans_by_rules(text, SECRET_RULES), key=lambda span: span[1])
        for text in texts
    ]
    actual = collect_spans(spark, secrets, texts)
    assert [
        [span for span in spans if span[0] != "random"] for spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(SECRET_RULES)


def test_pii_without_context_cues_matches_reference_regexes(spark):
    fragments = [
        *"@.+- (a0é😀",
        "b.c",
        "1.",
        "255.",
        "256",
        "007.",
        "+49",
        "4111 1111",
        "11111111",
    ]
    texts = [
        *generate_fuzz_texts(fragments),
        f"{LONG_TEXT} a@b.c",
        "1.2.3." + "0" * 4000,
    ]
    expected = [find_spans_by_rules(text, PII_RULES) for text in texts]
    assert collect_spans(spark, people, texts) == expected
    assert {span[0] for spans in expected for span in spans} == set(PII_RULES)


def test_token_efficiency_detects_random_keys_of_unknown_format(spark):
    rng = Random(6)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    actual = collect_span_values(
        spark, secrets, [f"é😀 use {key} here" for key in keys]
    ).values()
    assert sum(spans == [("random", key)] for key, spans in zip(keys, actual)) >= 196


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_most_long_single_case_keys(spark, letters):
    rng = Random(6)
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(200)]
    assert sum(map(bool, collect_spans(spark, secrets, keys))) >= 150


def test_digests_identifiers_and_words_are_not_flagged_as_secrets(spark):
    texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "D41D8CD98F00B204E9800998ECF8427E",
        "sha512-Zq8xK2mVp0Lw7RtY4bNc9Hd3",
        "checksum: Zq8xK2mVp0Lw7RtY4bNc9Hd3",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "parseXMLHttpRequest2Body MAX_RETRY_COUNT_V2 usr/lib/x86_64-linux-gnu",
        "Donaudampfschifffahrtsgesellschaft 2024-05-06T081500Z",
        "my2ndfavourite4everpassage",
        "i18n_l10n_a11y_k8s_v1beta1",
        f"{'GATTACA' * 6} {'q' * 40} lentokonesuihkuturbiinimoottori",
    ]
    assert collect_span_values(spark, secrets, texts) == dict.fromkeys(texts, [])


def test_context_cues_and_schemes_yield_validated_spans(spark):
    expected = {
        "to jo.doe [at] example [dot] org now": [
            ("masked_email", "jo.doe [at] example [dot] org")
        ],
        "ftp://jo:pw!@localhost/x": [("url_login", "jo:pw!")],
        "from 2001:db8::8a2e:7334.": [("ipv6", "2001:db8::8a2e:7334")],
        "Telephone: (020) 7946-0123": [("local_phone", "(020) 7946-0123")],
        "Address: 12 Example Road, soon": [("street_address", "12 Example Road")],
        "IBAN DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "IBAN AT61 1904 3002 3457 3201 100 EUR": [("iban", "AT61 1904 3002 3457 3201")],
        "IBAN MT84MALT011000012345MTLCAST001S": [
            ("iban", "MT84MALT011000012345MTLCAST001S")
        ],
        "IBAN BE68 5390 0754 7034 " * 2: [("iban", "BE68 5390 0754 7034")] * 2,
        "an jörg@müller.example.": [("international_email", "jörg@müller.example")],
        "请写jo@example.org谢谢": [("email", "jo@example.org")],
        "account no. 12345678": [("account", "12345678")],
        "SSN: 078-05-1120": [("national_id", "078-05-1120")],
        "IBAN DE88 3704 0044 0532 0130 00, SSN 000-12-3456": [],
        "at 12:30:45 std::add, hotel 1234567, account of 1984, v1.2.3 @home": [],
    }
    assert collect_span_values(spark, people, expected) == expected


def test_adversarial_inputs_run_in_linear_time(spark):
    texts = [
        unit * 100_000 for unit in ("1", "1.", "a", "a@", "+1", ":a", "Aa", "token ")
    ]
    start_time = time.monotonic()
    assert not any(
        collect_spans(spark, people, [texts[0], *texts[2:5], texts[2] + "@"])
    )
    assert len(collect_spans(spark, people, texts)) == len(
        collect_spans(spark, secrets, texts)
    )
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("find", [secrets, people])
def test_edge_case_rows_have_no_spans(spark, find):
    result = find(with_conflicting_columns(make_edge_case_df(spark), "found"))
    assert rows_of(result.select("found")) == [([],)] * len(make_edge_case_rows())
    assert find(make_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("redact", "before", "after"),
    [
        (without_secrets, f"é token = {'a1' * 15}; ok", "é [REDACTED]; ok"),
        (
            personal_data.redact_personal_data,
            "é a@1.2.3.4, b@c.de",
            "é [REDACTED], [REDACTED]",
        ),
    ],
)
def test_redaction_merges_overlapping_spans_and_preserves_other_rows(
    spark, redact, before, after
):
    input_df, expected_df = (
        with_conflicting_columns(make_docs_df(spark, [text]))
        for text in (before, after)
    )
    assert_same_rows(
        redact(make_edge_case_df(spark).union(input_df)),
        rows_of(make_edge_case_df(spark).union(expected_df)),
    )
