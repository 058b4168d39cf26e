"""Candidate span generation and feature extraction for PII detection."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

STANDARD_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STANDARD_KINDS, "ssn", "iban")

CONTEXT_CHARS = 32

# Cheap prefilters: every email span contains the address hint, and every other span the number hint.
ADDRESS_HINT_PATTERN = r"@|[\[(](?:at|AT)[\])]| dot | DOT "
NUMBER_HINT_PATTERN = r"[0-9]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return "".join(filter(str.isdecimal, value))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


# Matches of these formats are always reported if they pass validation. The lookbehinds don't affect
# the results; they avoid retrying the match at every character of a long run of letters or digits.
STANDARD_FORMATS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9]++(?:[ -][0-9]++)*+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

# High-recall patterns that also match dates, versions, order numbers and other PII kinds.
LOOSE_FORMATS = (
    (
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| at | ?@ ?)[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,4}",
    ),
    ("ip", r"(?ai)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}(?![\w:])"),
    ("ip", r"(?a)(?<!\d)\d{1,3}(?:(?:\[\.\]| dot )\d{1,3}){3}(?!\d)"),
    ("card", r"(?a)(?<!\d)\d{4}(?:[ .-]?\d){9,15}(?!\d)"),
    ("card", r"(?a)(?<!\d)\d{4}(?:[ .-]?\d{4}){3}(?!\d)"),
    ("phone", r"(?a)(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d){5,10}(?!\w)"),
    ("ssn", r"(?a)(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)"),
    (
        "iban",
        r"(?a)(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
)

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write correo courriel",
    "ip": "ip ipv6 host address client server",
    "card": "card visa mastercard amex credit karte tarjeta carte",
    "phone": "phone tel call mobile cell fax telefon teléfono téléphone",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto cuenta compte",
}
NON_PII_KEYWORDS = (
    "order invoice ticket serial isbn version build ref id sku total price date page"
)
COMMON_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "uk", "de", "es", "fr")
DATE = r"(?:19|20)\d\d[./-](?:\d\d?[./-]\d\d?|(?:19|20)\d\d)\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b"


class CandidateFinder:
    """Finds candidate PII spans with precompiled patterns and extracts their features."""

    def __init__(self):
        self._standard = [
            (kind, regex.compile(pattern), is_valid)
            for kind, (pattern, is_valid) in STANDARD_FORMATS.items()
        ]
        self._loose = [
            (kind, regex.compile(pattern)) for kind, pattern in LOOSE_FORMATS
        ]
        self._cues = {
            kind: set(keywords.split()) for kind, keywords in CONTEXT_KEYWORDS.items()
        }
        self._other_cues = set(NON_PII_KEYWORDS.split())
        self._part = regex.compile(r"[^\W_]+")
        self._date = regex.compile(DATE)

    def standard_spans(
        self, text: str, kinds: tuple[str, ...] = KINDS
    ) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches per kind, skipping those that fail validation."""
        for kind, pattern, is_valid in self._standard:
            if kind in kinds:
                yield from (
                    Span(kind, *m.span())
                    for m in pattern.finditer(text)
                    if is_valid(m[0])
                )

    def candidates(self, text: str, kinds: tuple[str, ...] = KINDS) -> list[Span]:
        """Return the distinct matches of the loose formats, which may overlap."""
        patterns = ((kind, pattern) for kind, pattern in self._loose if kind in kinds)
        return sorted(
            {
                Span(kind, *m.span())
                for kind, pattern in patterns
                for m in pattern.finditer(text)
            }
        )

    def features(self, text: str, span: Span) -> list[float]:
        """Return the span's feature vector: one-hot kind, format features and context features."""
        value = text[span.start : span.end]
        left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start]
        right_context = text[span.end : span.end + CONTEXT_CHARS]
        return [
            *(span.kind == kind for kind in KINDS),
            *self._format_features(span.kind, value),
            *self._context_features(span.kind, left_context, right_context),
        ]

    def _format_features(self, kind: str, value: str) -> list[float]:
        digits = extract_digits(value)
        tokens = self._part.findall(value) or [""]
        return [
            len(digits),
            sum(map(str.isalpha, value)),
            len(tokens),
            len(tokens[0]),
            len(tokens[-1]),
            max(map(len, tokens)),
            int(digits[:1] or -1),
            *(
                value.count(separator)
                for separator in (" ", "-", ".", "/", ":", "::", "(", "[", "@", "dot")
            ),
            kind == "card" and passes_luhn(digits),
            kind == "iban" and iban_remainder(value) == 1,
            tokens[-1].lower() in COMMON_DOMAINS,
            bool(self._date.match(value)),
        ]

    def _context_features(
        self, kind: str, left_context: str, right_context: str
    ) -> list[float]:
        left_tokens = self._part.findall(left_context.lower())[-3:]
        right_tokens = self._part.findall(right_context.lower())[:2]
        return [
            not self._cues[kind].isdisjoint(left_tokens),
            not self._cues[kind].isdisjoint(right_tokens),
            not self._other_cues.isdisjoint(left_tokens),
            left_context[-1:] in ("#", "$", "€", "£", "/", "=", "-", "."),
            left_context[-2:-1].isdecimal(),
            right_context[1:2].isdecimal(),
            left_context[-1:].isalpha() or right_context[:1].isalpha(),
        ]
