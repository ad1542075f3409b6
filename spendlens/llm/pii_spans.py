"""Extraction of potential PII spans. Every search runs in linear time on any input.

Base spans are validated emails, IP addresses, card numbers and international phone numbers, and are always reported.
All other spans are candidates to be scored by the labelers and the classifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "mailbox", "iban", "ssn", "tel", "account", "secret", "name")

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """alejandro alice amanda ana andreas andrew anna anne antonio barbara bob brian camille carlos carmen catherine
    charles christopher claire daniel david diego elena elizabeth emily emma francisco george hans isabel jacques
    james jane javier jean jennifer jessica john jorge josé joseph juan julia karen klaus laura linda lisa louis lucía
    luis lukas manuel margaret maria marie maría martin mary matthew michael miguel monika nancy nicolas olivia pablo
    patricia paul pedro peter pierre richard robert sabine sarah sophie stefan steven susan thomas ursula william
    wolfgang""".split()
)
# Titles and salutations that precede a name but are not part of it.
TITLES = frozenset(
    "dear dr frau herr madame miss monsieur mr mrs ms prof señor señora".split()
)

_LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED_AT = re.compile(r"[\[(]at[\])]")
_MAILBOX = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)
_CAPITALISED_RUN = re.compile(r"[A-ZÀ-Þ][a-zß-ÿ]++(?: [A-ZÀ-Þ][a-zß-ÿ]++)++")
_PATTERNS_WITH_DIGITS = {
    "iban": re.compile(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
    ),
    "ssn": re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "tel": re.compile(
        r"(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
    ),
    "account": re.compile(r"[0-9](?<!\w.)(?:[ -]?[0-9]){12,18}+(?!\w)"),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"
    ),
}


class Span(NamedTuple):
    """A text span with offsets in code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_spans(text: str) -> list[Span]:
    """Return all base spans and non-overlapping candidates, sorted by start offset and then by ``KINDS`` order."""
    has_digits = _DIGIT.search(text) is not None
    spans = [
        *_find_emails(text),
        *(_find_validated_numbers(text) if has_digits else ()),
    ]
    covered_mask = bytearray(len(text))
    for span in spans:
        covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for span in _find_candidates(text, has_digits):
        if covered_mask.find(1, span.start, span.end) < 0:
            covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            spans.append(span)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from the @, since a left-to-right search restarts at every letter of a long word."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_validated_numbers(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_candidates(text: str, has_digits: bool) -> Iterator[Span]:
    if _SPELLED_AT.search(text):
        yield from (Span("mailbox", *match.span()) for match in _MAILBOX.finditer(text))
    if has_digits:
        for kind, pattern in _PATTERNS_WITH_DIGITS.items():
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for run in _CAPITALISED_RUN.finditer(text):
        yield from _find_names(run)


def _find_names(run: re.Match) -> Iterator[Span]:
    """Yield capitalised word pairs that start with a given name, or else the first pair not starting with a title."""
    words = run[0].split(" ")
    start = run.start()
    pairs = []
    for word, next_word in zip(words, words[1:]):
        if word.lower() not in TITLES:
            pairs.append(
                (
                    word.lower() in GIVEN_NAMES,
                    Span("name", start, start + len(word) + 1 + len(next_word)),
                )
            )
        start += len(word) + 1
    yield from [span for has_given_name, span in pairs if has_given_name] or [
        span for _, span in pairs[:1]
    ]
