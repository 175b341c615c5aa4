"""High-confidence PII detection using regex patterns with checksum or range validation."""

from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points, end-exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Maps each kind to (required character, pattern, validator). The lookbehinds do not change the
# matches; they stop the regex engine from retrying at every character of a long run.
_RULES = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
    ),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": ("", r"[0-9](?:[ -]?[0-9]++)+", _is_card),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
# A text without any of these characters has no match.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return those that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _RULES.items()
        if required_char in text
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
