"""Candidate span generation and feature extraction for PII detection.

Every pattern runs in linear time on any input.
"""

import ipaddress
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import regex

from keepset.llm.boosting import N_BINS

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date")


class Span(NamedTuple):
    """A text span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return "".join(_DIGIT_GROUP_PATTERN.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ip_address(value: str) -> bool:
    try:
        return ipaddress.ip_address(value.replace("[.]", ".")) is not None
    except ValueError:
        return False


def _is_card(value: str, shortest: int = 14) -> bool:
    return shortest <= len(digits := extract_digits(value)) <= 19 and passes_luhn(
        digits
    )


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    return (
        regex.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", extract_digits(value))
        is not None
    )


def _has_obfuscated_email_marker(text: str) -> bool:
    return any(
        marker in text
        for marker in ("[at]", "(at)", "[AT]", "(AT)", " dot ", " DOT ", " @ ")
    )


def _has_digits(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _compile_patterns(*patterns: str) -> list[regex.Pattern]:
    return [regex.compile(pattern, regex.ASCII) for pattern in patterns]


class _PiiFormat(NamedTuple):
    """The patterns for one PII kind, a validator for matches, and a cheap prefilter for texts."""

    patterns: list["regex.Pattern"]
    is_valid: Callable[[str], bool] = bool
    may_occur: Callable[[str], bool] = _has_digits


# Strict formats: leftmost, non-overlapping matches that pass validation are always treated as PII.
_STRICT_FORMATS = {
    "email": _PiiFormat(
        _compile_patterns(
            r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        may_occur=lambda text: "@" in text,
    ),
    "ip": _PiiFormat(_compile_patterns(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"), _is_ipv4),
    "card": _PiiFormat(_compile_patterns(r"\d(?:[ -]?\d)++"), _is_card),
    "phone": _PiiFormat(_compile_patterns(r"\+\d[ ().\d-]+\d"), _is_phone),
}

# Candidate formats, matched at every start offset. Validity is a model feature here, not a filter.
_AT_PATTERN = r"(?: ?[\[(](?i:at)[\])] ?| (?i:at) | @ )"
_DOT_PATTERN = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_CANDIDATE_FORMATS = {
    "email": _PiiFormat(
        _compile_patterns(
            rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++){{1,4}}"
        ),
        _has_obfuscated_email_marker,
        may_occur=_has_obfuscated_email_marker,
    ),
    "ip": _PiiFormat(
        _compile_patterns(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b",
            r"\b\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}\b",
        ),
        _is_ip_address,
    ),
    "card": _PiiFormat(
        _compile_patterns(
            r"\b(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{4,5})\b"
        ),
        lambda value: _is_card(value, shortest=13),
    ),
    "phone": _PiiFormat(
        _compile_patterns(
            r"(?:\+\d{1,3}[ .-]?|\b1[ .-])?(?:\(\d{3}\) ?|\b\d{3}[ .-]?)\d{3}[ .-]?\d{4}\b",
            r"(?:\+|\b0)\d{1,4}(?:[ ./-]?\d{6,10}|(?:[ .-]\d{3,4}){2,3}|(?:[ .-]\d\d){4})\b",
        ),
        _is_phone,
    ),
    "ssn": _PiiFormat(_compile_patterns(r"\b\d{3}([ -]?)\d\d\1\d{4}\b"), _is_ssn),
    "iban": _PiiFormat(
        _compile_patterns(
            r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        lambda value: iban_remainder(value) == 1,
    ),
    "birth_date": _PiiFormat(
        _compile_patterns(r"\b(?:\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4})\b")
    ),
}

# Keywords that typically precede each PII kind, and keywords that precede non-personal numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "ipv6", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NON_PII_KEYWORDS = tuple(
    """order invoice isbn serial version build ticket tracking sku part item reference timestamp
    total population published updated""".split()
)

_KEYWORD_LOOKBACK_CHARS = 32
_DIGIT_GROUP_PATTERN = regex.compile(r"[0-9]+")


def _compile_reverse_keyword_pattern(keywords: tuple[str, ...]) -> regex.Pattern:
    return regex.compile(
        rf"\b(?:{'|'.join(keywords)})\b", regex.IGNORECASE | regex.REVERSE
    )


_KEYWORD_PATTERNS = {
    kind: _compile_reverse_keyword_pattern(words)
    for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_PATTERN = _compile_reverse_keyword_pattern(NON_PII_KEYWORDS)


def find_strict_spans(text: str) -> list[Span]:
    """Find unobfuscated emails, IPv4 addresses, card numbers and international phone numbers."""
    matches = _iter_matching_spans(text, _STRICT_FORMATS, overlapped=False)
    return [
        span
        for span in matches
        if _STRICT_FORMATS[span.kind].is_valid(text[span.start : span.end])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Find all distinct spans that match a high-recall candidate format. Spans may overlap."""
    return list(
        dict.fromkeys(_iter_matching_spans(text, _CANDIDATE_FORMATS, overlapped=True))
    )


def _iter_matching_spans(
    text: str, formats: Mapping[str, _PiiFormat], overlapped: bool
) -> Iterator[Span]:
    for kind, (patterns, _, may_occur) in formats.items():
        for pattern in patterns if may_occur(text) else ():
            for match in pattern.finditer(text, overlapped=overlapped):
                yield Span(kind, *match.span())


def extract_span_features(text: str, spans: list[Span]) -> np.ndarray:
    """Return a uint8 feature matrix with one row per span. ``spans`` must not be empty."""
    rows = [
        (
            *_extract_format_features(text[s.start : s.end], s.kind),
            *_extract_context_features(text, s),
        )
        for s in spans
    ]
    return np.minimum(rows, N_BINS - 1).astype(np.uint8)


def _extract_format_features(value: str, kind: str) -> tuple[int, ...]:
    group_lengths = [len(group) for group in _DIGIT_GROUP_PATTERN.findall(value)] or [0]
    return (
        *(kind == pii_kind for pii_kind in PII_KINDS),
        _CANDIDATE_FORMATS[kind].is_valid(value),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        "0123456789+(".find(value[0]) + 1,
        *(value.count(separator) for separator in " .-("),
    )


def _extract_context_features(text: str, span: Span) -> tuple[int, ...]:
    """Return distances to the nearest preceding keywords, and digit adjacency on each side."""
    before = text[max(span.start - _KEYWORD_LOOKBACK_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]

    def keyword_distance(pattern: regex.Pattern) -> int:
        match = pattern.search(before)
        return len(before) - match.end() if match else _KEYWORD_LOOKBACK_CHARS

    def digit_adjacency(adjacent_chars: str) -> int:
        if not _has_digits(adjacent_chars) and adjacent_chars[:1] != "+":
            return 0
        return 1 if adjacent_chars[0].isspace() else 2

    pii_dist = keyword_distance(_KEYWORD_PATTERNS[span.kind])
    non_pii_dist = keyword_distance(_NON_PII_KEYWORD_PATTERN)
    return (
        pii_dist,
        non_pii_dist,
        pii_dist < non_pii_dist,
        digit_adjacency(before[:-3:-1]),
        digit_adjacency(after),
    )
