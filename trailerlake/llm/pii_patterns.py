"""Regex detection of fixed-format PII: email and IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_PATTERN = re.compile(r"[0-9]")
# The lookbehind skips start positions inside a run of digits, which keeps the search linear.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII kind and its half-open range [`start`, `end`), in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, sorted by start and kind."""
    spans = list(_find_emails(text))
    if _DIGIT_PATTERN.search(text):
        rules = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each "@"; trying every start is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = "".join(_DIGIT_PATTERN.findall(match))
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT_PATTERN.findall(match)) <= 15
