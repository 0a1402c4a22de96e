"""Regex patterns and validation checks for detecting PII in standard formats."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# A match counts only if its capture group matched. Making the group optional and discarding
# prefix-only matches finds the same spans as requiring it, but avoids rescanning long prefixes.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"([0-9](?:[\x20-]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
}

# Prefilter: a PII kind can match only if the text contains one of these characters.
_TRIGGER_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}


class Span(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def match_rules(text: str, checksums: bool = True) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, sorted by kind and start.

    If `checksums` is false, card numbers are validated by length only, skipping the Luhn check.
    """
    return [
        Span(kind, *match.span())
        for kind in PII_KINDS
        if any(char in text for char in _TRIGGER_CHARS[kind])
        for match in _PATTERNS[kind].finditer(text)
        if match.lastindex and _is_valid(kind, match[0], checksums)
    ]


def _is_valid(kind: str, candidate: str, checksums: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in candidate.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(char) for char in candidate if char.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 13 <= len(digits) <= 19 and (not checksums or _luhn_sum(digits) % 10 == 0)


def _luhn_sum(digits: list[int]) -> int:
    return sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
