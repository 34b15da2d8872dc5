"""Regex patterns for fixed-format PII: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

from tastegrid.llm.tagging import Span

_DIGITS = "0123456789"
# Each digit's contribution to the Luhn checksum when doubled.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class PiiPattern(NamedTuple):
    """A regex whose matches must pass ``is_valid``. Texts without any ``cues`` character cannot match."""

    cues: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char in _DIGITS]


def _is_valid_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    return (
        12 <= len(digits) <= 19
        and (sum(digits[-1::-2]) + sum(_LUHN_DOUBLED[d] for d in digits[-2::-2])) % 10
        == 0
    )


# Non-matching character runs are either consumed or never rescanned, which keeps every search linear.
PII_PATTERNS = {
    "email": PiiPattern(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda found: "@" in found,
    ),
    "ip": PiiPattern(
        _DIGITS,
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_valid_ipv4,
    ),
    "card": PiiPattern(
        _DIGITS, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number
    ),
    "phone": PiiPattern(
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, by start and then pattern order."""
    spans = [
        Span(kind, *match.span())
        for kind, spec in PII_PATTERNS.items()
        if any(cue in text for cue in spec.cues)
        for match in spec.pattern.finditer(text)
        if spec.is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def fails_validation(kind: str, found: str) -> bool:
    """Return whether ``found`` fully matches the pattern for ``kind`` but is invalid, e.g. a 16-digit order number."""
    spec = PII_PATTERNS.get(kind)
    return bool(spec and spec.pattern.fullmatch(found) and not spec.is_valid(found))
