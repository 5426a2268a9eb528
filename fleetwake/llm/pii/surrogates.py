"""Generate surrogates that preserve an entity's kind, gender, script and format."""

import hmac
import itertools
import string
import unicodedata
from random import Random

from fleetwake.llm.pii.detection import iban_remainder, luhn_check_digit
from fleetwake.llm.pii.names import FAMILY, FEMALE, MALE, NAME_KINDS, SCRIPTS

# A surrogate grows by one part after this many collisions, so no format can run out of values.
_TRIES_PER_NAME, _TRIES_PER_FORMAT = 3, 16
_OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}

# Digits and the basic Latin, Cyrillic and Greek letters.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "абвгдежзийклмнопрстуфхцчшщыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_HEX_ALPHABETS = (string.digits, "abcdef")


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a candidate surrogate for a mention's ``value``, unpredictable without ``key``."""
    rng = _keyed_rng(key, kind, value, attempt)
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, parts=1 + attempt // _TRIES_PER_NAME)
    padding = "0" * (attempt // _TRIES_PER_FORMAT)
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            domain_prefix, dot, tld = domain.rpartition(".")
            # Seed by domain so that addresses sharing a domain also share its surrogate.
            new_prefix = _scramble(_keyed_rng(key, "domain", domain), domain_prefix)
            return f"{_scramble(rng, local_part + padding)}@{new_prefix}{dot}{tld}"
        case "card":
            digits = value[0] + _scramble(rng, value[1:-1] + padding)
            return digits + luhn_check_digit(digits)
        case "iban":
            country = value[:2]
            account = _scramble(rng, value[4:] + padding)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        case "ipv4":
            octets = (
                rng.choice(_OCTETS_BY_DIGITS[len(octet)]) for octet in value.split(".")
            )
            return ".".join(map(str, octets)) + _scramble(rng, padding)
        case "ipv6":
            return value[:4] + _scramble(rng, value[4:] + padding, keep_hex=True)
        case "phone" | "social_security":
            first_digit = "0" if value[0] == "0" else rng.choice("2345678")
            return first_digit + _scramble(rng, value[1:] + padding)
        case _:
            return _scramble(
                rng, value + padding, keep_hex=set(value) <= set(string.hexdigits)
            )


def match_original_format(kind: str, surrogate: str, original: str) -> str:
    """Apply the casing and separators of the ``original`` mention to ``surrogate``."""
    if kind in NAME_KINDS:
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind == "ipv4":
        return surrogate
    if kind == "email":
        pairs = itertools.zip_longest(surrogate, original, fillvalue="")
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    new_chars = iter(
        surrogate.upper() if kind == "ipv6" and original.isupper() else surrogate
    )
    return "".join(
        [*(next(new_chars) if old.isalnum() else old for old in original), *new_chars]
    )


def _keyed_rng(key: bytes, *parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def _script_and_category(char: str) -> tuple[str, str]:
    return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)


def _replacement_alphabet(char: str, keep_hex: bool) -> str:
    """Return the alphabet of ``char``, falling back to nearby characters of its script and case."""
    if not char.isalnum():
        return char
    for alphabet in _HEX_ALPHABETS if keep_hex else _ALPHABETS:
        if char.lower() in alphabet:
            return alphabet.upper() if char.isupper() else alphabet
    base = ord(char) // 32 * 32
    target = _script_and_category(char)
    return "".join(
        c for c in map(chr, range(base, base + 32)) if _script_and_category(c) == target
    )


def _scramble(rng: Random, value: str, keep_hex: bool = False) -> str:
    return "".join(rng.choice(_replacement_alphabet(char, keep_hex)) for char in value)


def _generate_name(rng: Random, kind: str, value: str, parts: int) -> str:
    script = SCRIPTS.get(_script_and_category(value[0])[0])
    if script is None:
        return "-".join(_scramble(rng, value) for _ in range(parts))
    if kind == FAMILY:
        is_female = value.endswith(script.female_last_letters)
        letter_pools = [script.consonants, script.vowels] * (parts + 1)
        endings = script.female_endings if is_female else script.male_endings
        return "".join(map(rng.choice, [*letter_pools, endings]))
    name_pool = {FEMALE: script.female, MALE: script.male}.get(kind)
    return "-".join(
        rng.choices(name_pool or rng.choice([script.female, script.male]), k=parts)
    )
