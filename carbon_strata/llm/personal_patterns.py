"""Detect PII with regexes and validators: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (required character, regex, validator). The first two regexes also match a bare
# prefix, which the validator rejects, so a long run is scanned once instead of once per character.
_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match[0],
    ),
    "ip": (".", re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ipv4_address),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)
# Text that does not match this prefilter cannot satisfy any rule.
PREFILTER_PATTERN = "[0-9@]"


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start.

    A match that fails validation is not retried with a shorter substring.
    """
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _RULES.items()
        if required_char in text
        for match in filter(is_valid, pattern.finditer(text))
    ]
