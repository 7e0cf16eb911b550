"""Regex and checksum detection of PII in standard formats."""

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that validate, by kind and start."""
    rules = {
        "ip": (_IP, is_ipv4),
        "card": (_CARD, lambda value: is_card_number(extract_digits(value))),
        "phone": (_PHONE, lambda value: 9 <= len(extract_digits(value)) <= 15),
    }
    spans = list(_find_emails(text))
    for kind, (pattern, is_valid) in rules.items():
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_DIGITS.sub("", text)


def is_ipv4(text: str) -> bool:
    """Return whether the text is four dot-separated numbers, each at most 255."""
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return bool(_IP.fullmatch(text)) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def is_card_number(digits: str) -> bool:
    """Return whether the string has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(_LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning left from each domain, which takes linear time on any input."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
