"""Tests PII detection against simple reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countscape.llm import personal_data, queries
from tests.comparison import assert_rows_equal
from tests.llm import corpora

CARD = "4111 1111 1111 1111"
IBAN = "BE68 5390 0754 7034"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, text: str) -> bool:
    digits = re.findall("[0-9]", text)
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in personal_data.find_spans(text)
    ]


def test_personal_data_spans_matches_reference_patterns(spark, medium_data):
    expected = []
    for doc_id, text in corpora.read(medium_data):
        spans = find_reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows_equal(queries.personal_data_spans(spark, medium_data), expected)


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from([*"a_@. -+(1é", "b.c", "0255", "256", "1.2.", "version ", CARD])
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    spans = [span[:3] for span in personal_data.find_spans(text) if span[0] in PATTERNS]
    assert spans == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("to GB83 WEST 1234 5698 7654 32.", []),
        ("4111 1111 1111 1112", []),
        ("from 2001:db8::8a2e:7334.", [("ipv6", "2001:db8::8a2e:7334")]),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("see 123-45-6789", []),
        ("SSN: 666-45-6789", []),
        ("Call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("Call about order 202-555-0143", []),
        ("Call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
    ],
)
def test_validates_additional_pii_types_by_checksum_and_context(text, expected):
    assert find_pii_matches(text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"{IBAN} BIC ABCDBEBB", [("iban", IBAN)]),
        (f"{IBAN} 2600 EUR", [("iban", IBAN)]),
        (f"{IBAN} {IBAN} {IBAN}", [("iban", IBAN)] * 3),
        (f"{CARD} 12/25", [("card_with_details", CARD)]),
        ("378282246310005 01-2031", [("card_with_details", "378282246310005")]),
        ("4111111111111111 123", [("card_with_details", "4111111111111111")]),
        ("4111 1111 1111 1112 12/25", []),
        (f"Order {CARD} 12/25", []),
    ],
)
def test_detects_ibans_and_cards_followed_by_adjacent_fields(text, expected):
    assert find_pii_matches(text) == expected


def test_context_words_adjust_confidence_score():
    texts = [f"invoice {CARD}", f"visa {'.' * 60} {CARD}", f"{CARD} (Visa)"]
    assert [personal_data.find_spans(text)[0][3] for text in texts] == [0.5, 0.75, 1.0]


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "1 ", "@a", "+1(", "A1", "AB12 ", "2abc:"]
)
def test_detects_pii_after_long_repetitive_input(run):
    assert find_pii_matches(f"{run * 200_000}; a@b.example")[0] == (
        "email",
        "a@b.example",
    )


def test_edge_case_rows_have_no_spans_and_offsets_count_code_points(spark):
    edge_cases = corpora.make_edge_case_documents()
    documents = corpora.frame(
        spark, [*edge_cases, (1, "\N{DNA DOUBLE HELIX}é a@b.example")]
    )
    expected = [(1, [{"kind": "email", "start": 3, "end": 14, "score": 0.85}])]
    expected += [(doc_id, []) for doc_id, _ in edge_cases]
    assert_rows_equal(personal_data.find_personal_data(documents), expected)
    assert personal_data.find_personal_data(documents.limit(0)).collect() == []


def test_redaction_covers_overlapping_spans(spark):
    documents = corpora.frame(spark, [(1, f"me@10.0.0.1 paid by {CARD}."), (2, None)])
    redacted = personal_data.redact_personal_data(documents)
    assert redacted.columns == documents.columns
    assert_rows_equal(
        redacted.select("doc_id", "text"), [(1, "[EMAIL] paid by [CARD]."), (2, "")]
    )
