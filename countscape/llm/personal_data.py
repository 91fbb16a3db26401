"""PII detection and redaction using regex matching, validation and context-based scoring.

Every pattern runs in linear time, even on long sequences of letters or digits.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from countscape.llm import corpus

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25

Span = tuple[str, int, int, float]

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, score double>>"
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    normalized = iban.replace(" ", "")
    number = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return 15 <= len(normalized) <= 34 and int(number) % 97 == 1


def _is_card(number: str) -> bool:
    return 13 <= len(_DIGIT.findall(number)) <= 19 and passes_luhn(number)


def _is_phone(number: str) -> bool:
    return 9 <= len(_DIGIT.findall(number)) <= 15


def _is_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Regex-based recognizer for one kind of PII.

    Finds leftmost, non-overlapping matches of `pattern` and validates them with `confirm`.
    If `lead_in` is set, a match requires a prefix of those characters and is extended to cover it.
    If `overruns` is set, an invalid match is retried with trailing words removed one at a time.
    The base `score` is raised by a nearby `supporting` word and lowered by a `doubting` word.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    supporting: str
    doubting: str = ""
    lead_in: str = ""
    overruns: bool = False

    def find(self, text: str) -> Iterator[Span]:
        pattern = re.compile(self.pattern)
        min_start = 0
        position = 0
        while position < len(text) and (match := pattern.search(text, position)):
            start, end = match.span()
            position = max(end, start + 1)
            if self.lead_in:
                start = min_start + len(text[min_start:start].rstrip(self.lead_in))
                if start == match.start():
                    min_start = start
                    continue
                min_start = end
            if validated := self._confirmed_part(text[start:end]):
                position = end = start + len(validated)
                yield self.kind, start, end, self._score(text, start, end)

    def _confirmed_part(self, candidate: str) -> str:
        while candidate and not self.confirm(candidate):
            candidate = candidate.rpartition(" ")[0] if self.overruns else ""
        return candidate

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        context = set(
            _WORD.findall(f"{before} {text[end : end + CONTEXT_CHARACTERS]}".lower())
        )
        boost = 0 if context.isdisjoint(self.supporting.split()) else CONTEXT_BOOST
        penalty = 0 if context.isdisjoint(self.doubting.split()) else CONTEXT_PENALTY
        return round(min(1.0, self.score + boost - penalty), 6)


_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telephone telefon teléfono téléphone"
_NUMBERING_WORDS = "invoice isbn order part serial tracking"
_NETWORK_WORDS = "address client host ip ipv login server"

# The first four base scores are high enough that the context penalty cannot drop them below
# MIN_SCORE.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lead_in=_MAILBOX_CHARACTERS,
        confirm=bool,
        score=0.85,
        supporting="contact correo courriel email mail mailto write",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirm=_is_ipv4,
        score=0.75,
        supporting=_NETWORK_WORDS,
        doubting="build chapter release section version",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirm=_is_card,
        score=0.75,
        supporting=_CARD_WORDS,
        doubting=_NUMBERING_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_is_phone,
        score=0.75,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=passes_mod_97,
        score=0.75,
        supporting="account bank compte cuenta iban konto transfer",
        overruns=True,
    ),
    # A trailing expiry date or security code extends the `card` match, which then fails validation.
    Recognizer(
        kind="card_with_details",
        pattern=r"[2-6](?<!\w.)[0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})"
        r"(?= (?:(?:0[1-9]|1[0-2])[/-](?:20)?[0-9]{2}|[0-9]{3})\b)",
        confirm=passes_luhn,
        score=0.6,
        supporting=_CARD_WORDS,
        doubting=_NUMBERING_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"[23](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b",
        confirm=_is_ipv6,
        score=0.65,
        supporting=_NETWORK_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_social_security_number,
        score=0.3,
        supporting="security social ssn taxpayer",
        doubting=_NUMBERING_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"[(0-9](?<![\w+(.-].)(?<![0-9] .)[0-9]{2,4}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,5}\b",
        confirm=_is_phone,
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_NUMBERING_WORDS,
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return doc_id and the PII `spans` (kind, start, end, score) in each input row's full text.

    Offsets are in code points, with an exclusive end. Spans are ordered by recognizer, then by
    start, and spans of different kinds may overlap. Null or empty text has no spans. No shuffle is
    needed, and duplicate rows and null ids get no special handling.
    """

    def detect_batch(texts: list[bytes]) -> list[list[Span]]:
        return [
            find_spans(corpus.decoded(text), recognizers, min_score) for text in texts
        ]

    return documents.select(
        "doc_id",
        corpus.map_texts(detect_batch, _SPANS_SCHEMA, corpus.to_utf8_bytes()).alias(
            "spans"
        ),
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder, and null text becomes an empty string. Other
    columns are preserved.
    """

    def redact(text: str) -> str:
        parts, last_end = [], 0
        spans = find_spans(text, recognizers, min_score)
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= last_end:
                parts += text[last_end:start], f"[{kind.upper()}]"
            last_end = max(last_end, end)
        return "".join(parts) + text[last_end:]

    def redact_batch(texts: list[bytes]) -> list[str]:
        return [redact(corpus.decoded(text)) for text in texts]

    return documents.withColumn(
        "text", corpus.map_texts(redact_batch, "string", corpus.to_utf8_bytes())
    )


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in `text` that score at least `min_score`."""
    spans = (span for recognizer in recognizers for span in recognizer.find(text))
    return [span for span in spans if span[3] >= min_score]
