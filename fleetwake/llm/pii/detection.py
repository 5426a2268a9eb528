"""PII detection: match identifiers by format, and person names by title or known given name."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from fleetwake.llm.pii.names import (
    FAMILY,
    GIVEN_NAMES,
    NAME_KINDS,
    TITLES,
    UNKNOWN_GENDER,
)
from fleetwake.llm.text import as_strings


class Mention(NamedTuple):
    """A PII match at characters ``[start, end)``; ``value`` is the entity's canonical form."""

    start: int
    end: int
    kind: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = r"[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_BEFORE = r"(?<!\w|[0-9][.-])"
_AFTER = r"(?!\w|[.-][0-9])"

# (kind, prefilter, pattern). A pattern only runs if its cheap prefilter matches. Earlier kinds take
# precedence on overlap. The prefix before \K only identifies the kind and stays in the text.
_PII_PATTERN_SPECS = (
    (
        "secret",
        rf"AKIA|ASIA|gh[pousr]_|xox|sk[-_]|{_SECRET_LABEL}",
        r"\b(?:AKIA|ASIA)\K[0-9A-Z]{16}\b"
        r"|\b(?:gh[pousr]_|xox[abprs]-|sk-|sk_live_|sk_test_)\K[0-9A-Za-z][0-9A-Za-z_-]{19,}"
        rf"""|{_SECRET_LABEL}["']? ?(?:=|:(?= ?\S{{0,64}}[0-9])) ?["']?(?:AKIA)?\K[^\s"']{{6,}}""",
    ),
    ("email", "@", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}"),
    (
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    (
        "card",
        "[0-9]{4}",
        rf"(?<!\+){_BEFORE}(?:[2-6][0-9]{{12,18}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}"
        rf"|3[0-9]{{3}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_AFTER}",
    ),
    (
        "social_security",
        "[0-9]-[0-9]{2}-",
        rf"{_BEFORE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_AFTER}",
    ),
    (
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
    ),
    (
        "ipv6",
        "[0-9A-Fa-f]{4}:",
        rf"(?<![\w:])(?=[23Ff][0-9A-Fa-f]{{2}}[0-9]:)(?:{_HEX}(?::{_HEX}){{7}}"
        rf"|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?!\w|:\w)",
    ),
    (
        "phone",
        r"\+[0-9]|[0-9]{4}",
        r"(?<![\w+])\+(?:[17]|[0-9]{3}(?=[ .(-])|[0-9]{2})[ .-]?\(?\K[0-9]"
        r"(?:[ .()-]{0,2}[0-9]){6,11}(?![0-9])"
        rf"|{_BEFORE}(?:\(\K[0-9]{{3}}\) ?|(?:1-\K)?[0-9]{{3}}[.-])"
        rf"[0-9]{{3}}[ .-][0-9]{{4}}{_AFTER}",
    ),
)
_PATTERNS = [regex.compile(pattern) for _, _, pattern in _PII_PATTERN_SPECS]

_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*\b"
_ANY_TITLE = "|".join(TITLES)
_ANY_GIVEN = "|".join(name.title() for name in GIVEN_NAMES)
_PERSON_PREFILTER = rf"(?:{_ANY_TITLE}|{_ANY_GIVEN})\.? \p{{Lu}}"
_PERSON = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?:(?P<title>{_ANY_TITLE})\.? )++(?:(?P<given>{_NAME}) )?"
    rf"|(?P<given>{_ANY_GIVEN}) )(?:(?P<given>{_ANY_GIVEN}) |\p{{Lu}}\. ){{0,3}}(?P<family>{_NAME})"
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}}\b)")


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 checksum of an IBAN without spaces; it is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit that completes a card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def find_mentions(texts: pa.Array) -> Iterator[list[Mention]]:
    """Yield the sorted, non-overlapping mentions in each full text; a null text has none."""
    prefilters = [
        *(prefilter for _, prefilter, _ in _PII_PATTERN_SPECS),
        _PERSON_PREFILTER,
    ]
    prefilter_hits = zip(
        *(pc.match_substring_regex(texts, p).to_pylist() for p in prefilters)
    )
    for text, (*identifier_hits, person_hit) in zip(as_strings(texts), prefilter_hits):
        mentions = []
        for (kind, _, _), pattern, hit in zip(
            _PII_PATTERN_SPECS, _PATTERNS, identifier_hits
        ):
            if hit:
                text = _extract_and_mask(text, pattern, kind, mentions)
        if person_hit:
            mentions.extend(_find_person_mentions(text))
        yield sorted(mentions)


def _canonicalise(kind: str, raw_value: str) -> str:
    if kind in ("email", "ipv4", *NAME_KINDS):
        return raw_value.lower()
    alphanumeric = "".join(filter(str.isalnum, raw_value))
    return alphanumeric.lower() if kind == "ipv6" else alphanumeric


def _has_valid_checksum(kind: str, value: str) -> bool:
    """Validate card and IBAN check digits to rule out serial numbers with the same format."""
    match kind:
        case "card":
            return value[-1] == luhn_check_digit(value[:-1])
        case "iban":
            return iban_remainder(value) == 1
        case _:
            return True


def _extract_and_mask(
    text: str, pattern: regex.Pattern, kind: str, mentions: list[Mention]
) -> str:
    """Append valid matches to ``mentions`` and mask them so that later patterns skip them."""

    def mask_match(match: regex.Match) -> str:
        value = _canonicalise(kind, match[0])
        if not value or not _has_valid_checksum(kind, value):
            return match[0]
        mentions.append(Mention(*match.span(), kind, value))
        return "\n" * len(match[0])

    return pattern.sub(mask_match, text)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect person names, then yield every capitalised occurrence of their parts in the text."""
    kind_by_name = {}
    for person in _PERSON.finditer(text):
        given_names = [name.lower() for name in person.captures("given")]
        if person["family"].lower() in given_names:
            continue
        title_kinds = (TITLES[title] for title in person.captures("title"))
        gender = next(
            (kind for kind in title_kinds if kind != UNKNOWN_GENDER), UNKNOWN_GENDER
        )
        kind_by_name |= {name: GIVEN_NAMES.get(name, gender) for name in given_names}
        kind_by_name.setdefault(person["family"].lower(), FAMILY)
    for word in _CAPITALISED.finditer(text):
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, _canonicalise(kind, word[0]))
