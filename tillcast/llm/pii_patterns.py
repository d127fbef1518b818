"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping, and those that fail validation are dropped. The patterns are
written to run in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each match's kind, start and exclusive end in code points, ordered by `PATTERN_KINDS` and then by start."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLES[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_ip(match: str) -> bool:
    return all(map(is_octet, match.split(".")))


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
