"""Generate a keyed surrogate for an entity and format it to match the original mention."""

import hmac
import ipaddress
import string
import unicodedata
from random import Random

from dealtape.llm.entities import (
    FEMALE,
    GIVEN_NAME,
    MALE,
    SURNAME,
    NameLexicon,
    format_ipv6_hex,
    iban_remainder,
    luhn_remainder,
)

# After this many attempts, a surrogate grows by one character (or one part, for a name). This lets
# every entity get a surrogate even if the corpus exhausts a format's value space.
ATTEMPTS_PER_SIZE = 16

# A surname is a stem, chosen by script, followed by an ending, chosen by script and gender.
_SURNAME_STEMS = {
    "LATIN": "Ash Black Brad Brook Cald Fair Green Hart Haw King Lang Mar North Oak Red Stan Thorn "
    "West Whit Win".split(),
    "CYRILLIC": "Бел Волк Гром Дуб Зайц Карп Лебед Мороз Орл Сокол Тих Шест".split(),
    "GREEK": "Αλεξ Αντων Βασιλ Δημητρ Θεοδωρ Μιχαηλ Νικολ Παυλ Πετρ Σταυρ".split(),
}
_LATIN_ENDINGS = (
    "bury by combe dale den field ford ham ley more ton well wick wood worth".split()
)
_SURNAME_ENDINGS = {
    ("LATIN", FEMALE): _LATIN_ENDINGS,
    ("LATIN", MALE): _LATIN_ENDINGS,
    ("CYRILLIC", FEMALE): "ина инская ова овская".split(),
    ("CYRILLIC", MALE): "ин инский ов овский".split(),
    ("GREEK", FEMALE): "άκη άτου ίδου οπούλου".split(),
    ("GREEK", MALE): "άκης άτος ίδης όπουλος".split(),
}
_ASCII_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_CLASSES = (string.digits, "abcdef", "ABCDEF")


def get_unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _replacement_alphabet(char: str, char_classes: tuple[str, ...]) -> str:
    """Return the valid replacements for `char`: the same character class, or same script and case."""
    if char.isascii() or not char.isalnum():
        return next(
            (char_class for char_class in char_classes if char in char_class), char
        )
    script_and_category = get_unicode_script(char), unicodedata.category(char)
    candidates = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
    return "".join(
        c
        for c in candidates
        if (get_unicode_script(c), unicodedata.category(c)) == script_and_category
    )


def _randomize_preserving_format(
    value: str, rng: Random, char_classes: tuple[str, ...] = _ASCII_CLASSES
) -> str:
    return "".join(
        rng.choice(_replacement_alphabet(char, char_classes)) for char in value
    )


def _generate_name(
    kind: str, value: str, gender: str, rng: Random, given_names: NameLexicon
) -> str:
    key = get_unicode_script(value[0]), gender
    if kind == GIVEN_NAME and key in given_names:
        return rng.choice(given_names[key])
    if kind == SURNAME and key in _SURNAME_ENDINGS:
        return rng.choice(_SURNAME_STEMS[key[0]]) + rng.choice(_SURNAME_ENDINGS[key])
    return _randomize_preserving_format(value, rng)


def _generate_identifier(kind: str, value: str, extra_length: int, rng: Random) -> str:
    padded = value + "0" * extra_length
    match kind:
        case "email":
            prefix, _, tld = value.rpartition(".")
            return f"{_randomize_preserving_format('a' * extra_length + prefix, rng)}.{tld}"
        case "phone":
            return rng.choice("23456789") + _randomize_preserving_format(
                padded[1:], rng
            )
        case "ssn":
            area, group, serial = (
                rng.randint(1, max_value) for max_value in (665, 99, 9999)
            )
            return f"{area:03}{group:02}{serial:04}{_randomize_preserving_format(padded[9:], rng)}"
        case "card":
            payload = value[0] + _randomize_preserving_format(padded[2:], rng)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            country = value[:2]
            account = _randomize_preserving_format(padded[4:], rng)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            # An address can't be extended, so stop preserving each octet's digit count instead.
            bounds_by_width = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
            bounds = (
                (0, 255) if extra_length else bounds_by_width[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.randint(*octet_bounds)) for octet_bounds in bounds)
        case "ipv6":
            address = (
                rng.getrandbits(128)
                if extra_length
                else _randomize_preserving_format(value, rng, _HEX_CLASSES)
            )
            return format_ipv6_hex(ipaddress.IPv6Address(address))
    is_hex = all(char in string.hexdigits for char in value)
    return _randomize_preserving_format(
        padded, rng, _HEX_CLASSES if is_hex else _ASCII_CLASSES
    )


def propose(
    key: bytes,
    kind: str,
    value: str,
    gender: str | None,
    attempt: int,
    given_names: NameLexicon,
) -> str:
    """Generate a candidate surrogate of the same kind, format, script and gender.

    Kinds that have a checksum get a valid one. The generator is seeded with the HMAC of the entity
    and attempt number, so the surrogate can't be traced back to the original without the key.
    """
    rng = Random(hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    extra_length = attempt // ATTEMPTS_PER_SIZE
    if kind not in (GIVEN_NAME, SURNAME):
        return _generate_identifier(kind, value, extra_length, rng)
    gender, parts = gender or rng.choice([FEMALE, MALE]), value.split("-")
    parts += parts[-1:] * extra_length
    return "-".join(
        _generate_name(kind, part, gender, rng, given_names) for part in parts
    ).lower()


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format the surrogate with the casing and separators of the mention it replaces."""
    if kind in (GIVEN_NAME, SURNAME):
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if kind == "email":
        pairs = zip(surrogate, mention.rjust(len(surrogate), mention[0]))
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    if kind == "ipv6":
        return surrogate.upper() if mention.isupper() else surrogate
    if kind in ("ipv4", "secret"):
        return surrogate
    surrogate_chars = iter(surrogate)
    formatted = "".join(
        next(surrogate_chars) if old.isalnum() else old for old in mention
    )
    return formatted + "".join(surrogate_chars)
