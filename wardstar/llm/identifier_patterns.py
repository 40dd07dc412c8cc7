"""Detect PII that a regular expression and a validation check can reliably identify."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Every valid match contains one of these characters, so most texts can be skipped quickly.
PREFILTER_PATTERN = "[@0-9]"

# The trailing groups of these two patterns are optional, so a non-matching run is consumed once
# rather than retried from each character. Only matches that capture the group are valid.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# One (required character, pattern, validator) rule for each of `PATTERN_KINDS`.
_RULES = (
    ("@", _EMAIL_PATTERN, lambda match: match[1]),
    (".", _IP_PATTERN, _is_ip),
    ("", _CARD_PATTERN, _is_card),
    ("+", _PHONE_PATTERN, lambda match: 8 <= len(_digits(match)) <= 15),
)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, ordered by start."""
    for kind, (required_char, pattern, is_valid) in zip(PATTERN_KINDS, _RULES):
        if required_char in text:
            for match in filter(is_valid, pattern.finditer(text)):
                yield Span(kind, *match.span())
