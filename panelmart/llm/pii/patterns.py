"""Regex detection of PII in standard formats, and plausibility checks for each kind of span.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import ipaddress
import re
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

# Consume the entire run of local-part characters even if no domain follows, so it is never rescanned.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OBFUSCATED_EMAIL = re.compile(
    r"\w ?(@|[(\[]at[)\]]) ?[\w-]+ ?(\.|[(\[]?dot\b)|\w at [\w-]+ dot \w", re.IGNORECASE
)

# A text must contain at least one of these characters to match.
PREFILTER_PATTERN = "[0-9@]"


class Span(NamedTuple):
    """A PII span covering the code points `[start, end)` of a text."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation.

    IP octets must be at most 255, card numbers must have 16 to 19 digits and pass the Luhn check, and phone
    numbers must have 8 to 15 digits. Spans are ordered by kind and then by start; different kinds may overlap.
    """
    matches = {
        "email": (
            [match for match in _EMAIL.finditer(text) if match[1]]
            if "@" in text
            else []
        ),
        "ip": [
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ],
        "card": [
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ],
        "phone": [
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ],
    }
    return [Span(kind, *match.span()) for kind in BASE_KINDS for match in matches[kind]]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a tagged value is plausible for its PII kind, allowing non-standard formats."""
    n_digits = len(_extract_digits(value))
    match kind:
        case "email":
            return len(value) <= 320 and bool(_OBFUSCATED_EMAIL.search(value))
        case "ip":
            return n_digits >= 4 and _is_ip_address(value.replace("[.]", "."))
        case "card":
            return 13 <= n_digits <= 19
        case "phone":
            return 9 <= n_digits <= 16
        case _:
            return (
                len(value) >= 20
                and 0 < n_digits < len(value)
                and len(value.split()) == 1
            )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _is_card_number(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True
