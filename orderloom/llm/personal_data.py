"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

# Java regex that matches every text containing an entity, so other texts can skip the Python scan.
ENTITY_PREFILTER_REGEX = (
    r"@[A-Za-z0-9-]|\+[0-9]|[0-9](?:\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){12})"
)


class Span(NamedTuple):
    """A detected entity with its kind, code point offsets (end exclusive) and normalised value."""

    kind: str
    start: int
    end: int
    value: str


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _parse_email(match: re.Match) -> str | None:
    return match[0].lower() if match["domain"] else None


def _parse_ip(match: re.Match) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card(match: re.Match) -> str | None:
    if not 13 <= len(digits := _extract_digits(match)) <= 19:
        return None
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return digits if (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0 else None


def _parse_phone(match: re.Match) -> str | None:
    return digits if 9 <= len(digits := _extract_digits(match)) <= 15 else None


# Maps each entity kind to a required substring, a regex, and a parser that validates and normalises
# the match. To keep matching linear-time, an email local part without a domain is matched and then
# discarded, and an IP address cannot start in the middle of a number.
_DETECTORS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]+(?P<domain>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _parse_email,
    ),
    "ip": (".", r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}", _parse_ip),
    "card": ("", r"[0-9](?:[\x20-]?[0-9]+)+", _parse_card),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]", _parse_phone),
}
ENTITY_KINDS = tuple(_DETECTORS)


def find_entities(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, grouped by entity kind.

    IP octets must be at most 255, card numbers need 13 to 19 digits and a valid Luhn checksum, and
    phone numbers need 9 to 15 digits. Invalid matches are not searched for shorter ones. Spans of
    different kinds may overlap.
    """
    return [
        Span(kind, *match.span(), value)
        for kind, (required_substring, pattern, parser) in _DETECTORS.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if (value := parser(match))
    ]
