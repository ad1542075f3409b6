"""Noisy labeling functions that vote on whether a span is PII, and feature extraction for the span classifier."""

from __future__ import annotations

import re
from bisect import bisect
from itertools import accumulate
from typing import NamedTuple

from spendlens.llm.pii_spans import (
    BASE_KINDS,
    GIVEN_NAMES,
    KINDS,
    TITLES,
    Span,
    extract_digits,
    passes_luhn,
)

PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W\d_]+")

# Standard format of each span kind.
_CARD_FORMAT = r"[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4,6}(\1[0-9]{3,5}){1,3}"
_FORMAT_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}"),
    "ip": re.compile(r"(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}"),
    "card": re.compile(_CARD_FORMAT),
    "phone": re.compile(r"\+[1-9][0-9]{0,2}[ .-]?(\([0-9]{1,4}\))?([ .-]?[0-9]){6,14}"),
    "mailbox": re.compile(r".{1,250}\W[A-Za-z]{2,24}"),
    "iban": re.compile(
        r"[A-Z0-9]{15,34}|[A-Z0-9]{4}( [A-Z0-9]{4}){2,7}( [A-Z0-9]{1,3})?"
    ),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "tel": re.compile(
        r"\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
    ),
}

# Gazetteers: top-level domains, card issuers, calling codes, IBAN countries, key prefixes and family names.
_DOMAINS = re.compile(r"\W(com|de|edu|es|eu|fr|gov|info|io|net|org|uk)$", re.IGNORECASE)
_ISSUERS = re.compile(r"^(2[2-7]|3[04-8]|4|5[1-5]|6011|6[25])")
_GAZETTEERS = {
    "email": _DOMAINS,
    "mailbox": _DOMAINS,
    "card": _ISSUERS,
    "phone": re.compile(
        r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
    ),
    "iban": re.compile(r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"),
    "secret": re.compile(r"^(AIza|AKIA|ASIA|gh[opsu]_|glpat-|[ps]k[_-]|xox[abp]-)"),
    "name": re.compile(
        r" (Becker|Bernard|Brown|Davis|Doe|Dubois|Durand|Fernández|Fischer|García|González|Johnson|Jones|López|Martin"
        r"|Martínez|Meyer|Miller|Moreau|Müller|Pérez|Rodríguez|Schmidt|Schneider|Smith|Taylor|Weber|Williams|Wilson)$"
    ),
}
# Reserved addresses, placeholder values, and suffixes of names that do not refer to people.
_PLACEHOLDERS = re.compile(
    r"^(0\.0\.0\.0|127\.0\.0\.1|255\.255\.255\.\d+)$|EXAMPLE|xxxx"
    r"| (Airport|Avenue|College|Commons|Foundation|Institute|License|Public|Road|School|Street|University)$"
)

# Context keywords that indicate each kind of PII, or a non-PII number or title.
_MAIL_CUES = frozenset(
    "contact correo courriel email kontakt mail mailto reach write".split()
)
_PAYMENT_CUES = frozenset(
    "account amex bank card carte compte credit cuenta iban karte konto tarjeta visa".split()
)
_PHONE_CUES = frozenset(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
)
_CUES = {
    "email": _MAIL_CUES,
    "mailbox": _MAIL_CUES,
    "ip": frozenset("address client host ip login server".split()),
    "card": _PAYMENT_CUES,
    "account": _PAYMENT_CUES,
    "iban": _PAYMENT_CUES,
    "phone": _PHONE_CUES,
    "tel": _PHONE_CUES,
    "ssn": frozenset("security social ssn taxpayer".split()),
    "secret": frozenset(
        "apikey auth bearer credential key passwd password secret token".split()
    ),
    "name": TITLES
    | frozenset("customer name named patient regards signed sincerely".split()),
}
_NON_PII_CUES = frozenset(
    "build checksum commit doi hash invoice isbn order serial sha sku tracking version".split()
)


class Mention(NamedTuple):
    """A span's kind, text and surrounding context."""

    kind: str
    value: str
    before: str
    after: str
    words_before: list[str]


def _to_vote(is_personal: object) -> int:
    return PERSONAL if is_personal else HARMLESS


def layout_vote(mention: Mention) -> int:
    """Vote on whether the span matches its kind's format. Secrets differ from words by letter-to-digit transitions."""
    if mention.kind == "secret":
        return _to_vote(len(re.findall(r"[A-Za-z][0-9]", mention.value)) >= 2)
    return (
        _to_vote(_FORMAT_PATTERNS[mention.kind].fullmatch(mention.value))
        if mention.kind in _FORMAT_PATTERNS
        else ABSTAIN
    )


def checksum_vote(mention: Mention) -> int:
    """Vote on whether the span passes range and checksum validation. Base spans are already validated."""
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return _to_vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    if mention.kind == "account":
        return _to_vote(passes_luhn(extract_digits(mention.value)))
    return PERSONAL if mention.kind in BASE_KINDS else ABSTAIN


def gazetteer_vote(mention: Mention) -> int:
    """Vote ``HARMLESS`` for a known placeholder and ``PERSONAL`` for a known domain, prefix or family name."""
    if _PLACEHOLDERS.search(mention.value):
        return HARMLESS
    return (
        PERSONAL
        if mention.kind in _GAZETTEERS
        and _GAZETTEERS[mention.kind].search(mention.value)
        else ABSTAIN
    )


def given_name_vote(mention: Mention) -> int:
    """Vote on whether a name starts with a known given name. Abstain if an unknown name follows a title."""
    if mention.kind != "name":
        return ABSTAIN
    if mention.value.partition(" ")[0].lower() in GIVEN_NAMES:
        return PERSONAL
    return ABSTAIN if TITLES.intersection(mention.words_before[-1:]) else HARMLESS


def cue_vote(mention: Mention) -> int:
    """Vote based on the nearest context keyword before the span."""
    for word in reversed(mention.words_before):
        if word in _CUES[mention.kind] or word in _NON_PII_CUES:
            return _to_vote(word in _CUES[mention.kind])
    return ABSTAIN


def boundary_vote(mention: Mention) -> int:
    """Vote ``HARMLESS`` inside a longer word or path, and ``PERSONAL`` for a non-name span in a quoted assignment."""
    if re.search(r"[\w/]", mention.before[-1:] + mention.after):
        return HARMLESS
    return (
        PERSONAL
        if mention.kind != "name" and re.search(r"= ?[\"']$", mention.before)
        else ABSTAIN
    )


LABELERS = (
    layout_vote,
    checksum_vote,
    gazetteer_vote,
    given_name_vote,
    cue_vote,
    boundary_vote,
)

_LENGTH_EDGES = (8, 12, 16, 24, 48)
_SHARE_LEVELS = 4
# Feature cardinalities: each labeler's vote, the span kind, and the length and digit-ratio bins per kind.
_FEATURE_SIZES = (
    *[3] * len(LABELERS),
    len(KINDS),
    len(KINDS) * (len(_LENGTH_EDGES) + 1),
    len(KINDS) * _SHARE_LEVELS,
)
*_FEATURE_STARTS, FEATURE_COUNT = accumulate(_FEATURE_SIZES, initial=0)


def featurise_span(text: str, span: Span) -> tuple[list[int], list[int]]:
    """Return a span's ``LABELERS`` votes and its feature indices in a one-hot vector of length ``FEATURE_COUNT``."""
    before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    value = text[span.start : span.end]
    words = _WORD.findall(before.lower())[-_CONTEXT_WORDS:]
    mention = Mention(span.kind, value, before, text[span.end : span.end + 1], words)
    votes = [labeler(mention) for labeler in LABELERS]
    kind_index = KINDS.index(span.kind)
    levels = [
        *(vote + 1 for vote in votes),
        kind_index,
        kind_index * (len(_LENGTH_EDGES) + 1) + bisect(_LENGTH_EDGES, len(value)),
        kind_index * _SHARE_LEVELS
        + _SHARE_LEVELS * len(extract_digits(value)) // (len(value) + 1),
    ]
    return votes, [
        start + level for start, level in zip(_FEATURE_STARTS, levels, strict=True)
    ]
