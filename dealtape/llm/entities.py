"""Detect PII and secrets in text using regular expressions and checksums."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

FEMALE, MALE = "female", "male"
GIVEN_NAME, SURNAME = "given_name", "surname"

# Keyed by (script, gender). For a production corpus, pass longer lists to `PiiDetector`.
NameLexicon = Mapping[tuple[str, str], Sequence[str]]

# Common given names.
GIVEN_NAMES: NameLexicon = {
    (
        "LATIN",
        FEMALE,
    ): "Alice Anna Camille Carmen Claire Emma Julia Laura Lucía Maria Mary "
    "Monika Olivia Sarah Sophie Susan".split(),
    (
        "LATIN",
        MALE,
    ): "Carlos Daniel David Hans James Javier John José Klaus Louis Michael "
    "Paul Peter Pierre Robert Thomas".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Maps each honorific to the gender it implies.
TITLES = {
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra".split(), FEMALE),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), None),
}
# Lowercase particles that may precede a surname.
SURNAME_PARTICLES = "da de del den der di du la le van von".split()

# Lists the one- and two-digit ITU-T E.164 calling codes; all others have three digits.
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)
_PHONE_LABEL = r"\b(?i:call|fax|mobile|(?:tele)?phone|t[eé]l(?:[eé]fono?)?)\.?:? "
_DATE = r"(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})\b"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_PART = r"[\w.%+-]+(?:(?<=\b[Oo])'[\w.%+-]+)?"
_SECRET_NAME = r"(?i:(?:access|api|private|secret)[_-]?key|passw(?:or)?d|secret|token)"
_SECRET_PREFIX = r"(?:AKIA|gh[opsu]_|sk-|sk_live_|xox[abp]-)"
_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*"
_CAPITALISED_WORD = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}})\b")


class Mention(NamedTuple):
    """An entity span in code points. All variants of an entity share one `kind` and `value`."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def format_ipv6_hex(address: ipaddress.IPv6Address) -> str:
    """Return the compressed hex form, avoiding dotted notation for IPv4-mapped addresses."""
    if address.ipv4_mapped is None:
        return address.compressed
    high, low = divmod(int(address.ipv4_mapped), 1 << 16)
    return f"::ffff:{high:x}:{low:x}"


def _extract_digits(found: str) -> str:
    return re.sub(r"\D", "", found)


def _normalize_card(found: str) -> str | None:
    digits = _extract_digits(found)
    return digits if len(digits) >= 13 and luhn_remainder(digits) == 0 else None


def _normalize_iban(found: str) -> str | None:
    compact = found.replace(" ", "")
    return compact if len(compact) >= 15 and iban_remainder(compact) == 1 else None


def _normalize_phone(found: str) -> str | None:
    return _extract_digits(found) if 7 <= len(_extract_digits(found)) <= 12 else None


def _normalize_ipv6(found: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(found)
    except ValueError:
        return None
    return format_ipv6_hex(address) if len(_extract_digits(found)) >= 4 else None


# (kind, pattern, normalizer). The normalizer returns the captured group's canonical value, or None
# if it fails validation. When mentions overlap, the pattern listed first takes precedence.
_PATTERNS: list[tuple[str, str, Callable[[str], str | None]]] = [
    (
        "secret",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s+([\w+/][\w+/=\s]{30,}[\w+/=])",
        str,
    ),
    ("secret", r"://[^\s:/@]+:([^\s:/@A-Za-z\d]*+[^\s:/@]+)@", str),
    ("secret", r"(?<![\w.-])eyJ([\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", str),
    (
        "email",
        rf"(?u)(?<![\w.%+-])({_EMAIL_LOCAL_PART}@(?:[\w-]+\.)+[^\W\d_]{{2,}})",
        str.lower,
    ),
    (
        "secret",
        rf"\b{_SECRET_PREFIX}((?=[A-Za-z_-]{{0,64}}\d|[A-Z]{{16}}\b)[\w-]{{16,}})",
        str,
    ),
    (
        "secret",
        rf"""{_SECRET_NAME}["']? ?[:=] ?["']?((?=[A-Za-z]{{0,64}}[\d_+/])[\w+/!@#$%^&*-]{{8,}})""",
        str,
    ),
    (
        "iban",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _normalize_iban,
    ),
    (
        "card",
        r"(?<![\w+])(?<!\d[.,-])([2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))\b",
        _normalize_card,
    ),
    ("ipv4", rf"\b(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})\b(?!\.\d)", str),
    (
        "ipv6",
        r"(?<![\w:])([\dA-Fa-f]{1,4}(?::[\dA-Fa-f]{0,4}){1,6}:[\dA-Fa-f]{1,4})\b",
        _normalize_ipv6,
    ),
    ("ssn", r"(?<![\w-])([0-8]\d\d-\d\d-\d{4})\b(?!-\d)", _extract_digits),
    (
        "phone",
        r"(?:\+1[ .-]?|(?<![\w+.-])(?:1[.-])?)((?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})\b",
        _normalize_phone,
    ),
    (
        "phone",
        rf"(?<!\w){_COUNTRY_CODE}[ .-]?(?:\(0\) ?)?((?:\(\d{{1,4}}\) ?)?\d(?:[ .-]?\d){{4,11}})\b",
        _normalize_phone,
    ),
    (
        "phone",
        rf"{_PHONE_LABEL}(?!{_DATE})(\d(?:[ ./-]?\d){{6,11}})\b",
        _normalize_phone,
    ),
]


class PiiDetector:
    """Detects PII. Person names match a known given name or title followed by capitalised words."""

    def __init__(self, given_names: NameLexicon = GIVEN_NAMES):
        self.genders = {
            name: key[1] for key, names in given_names.items() for name in names
        }
        self.patterns = [
            (
                kind,
                re.compile(pattern, 0 if pattern.startswith("(?u)") else re.ASCII),
                normalize,
            )
            for kind, pattern, normalize in _PATTERNS
        ]
        self.person = regex.compile(
            r"\b(?=\p{Lu})(?:(?P<title>\L<titles>)\.?(?: \L<titles>\.?)?|(?P<part>\L<known>))"
            r"(?: (?:\p{Lu}\. )?(?:\L<particles> ){0,2}(?!\L<titles>\b)"
            rf"(?P<part>{_NAME})\b){{1,3}}",
            titles=list(TITLES),
            known=list(self.genders),
            particles=SURNAME_PARTICLES,
        )
        name_prefixes = "|".join(map(re.escape, [*TITLES, *self.genders]))
        self.clue = rf"[0-9@]|{_SECRET_NAME}|{_SECRET_PREFIX}|eyJ|PRIVATE KEY|(?:{name_prefixes})\.? "

    def _people(self, text: str) -> Iterator[Mention]:
        """Yield a mention for each name part, including standalone and uppercase occurrences.

        A middle part is classified as a given name if it is in the lexicon, otherwise as a surname.
        """
        entities_by_name = {}
        for match in self.person.finditer(text):
            names = match.captures("part")
            gender = TITLES.get(match["title"])
            if names[:1] == names[1:2]:
                continue
            for position, name in enumerate(names, 1):
                is_given_name = position < len(names) and (
                    position == 1 or name in self.genders
                )
                gender = self.genders.get(name, gender) if is_given_name else gender
                kind = GIVEN_NAME if is_given_name else SURNAME
                entities_by_name.setdefault(name.upper(), (kind, name.lower(), gender))
        for word in _CAPITALISED_WORD.finditer(text) if entities_by_name else ():
            if entity := entities_by_name.get(word[0].upper()):
                yield Mention(*word.span(), *entity)

    def _candidates(self, text: str) -> Iterator[Mention]:
        for kind, pattern, normalize in self.patterns:
            for match in pattern.finditer(text):
                # A space-separated number may over-match the next token, so trim it until valid.
                matched_text, start = match[1], match.start(1)
                while matched_text and not normalize(matched_text):
                    matched_text = matched_text.rpartition(" ")[0]
                if matched_text:
                    yield Mention(
                        start, start + len(matched_text), kind, normalize(matched_text)
                    )
        yield from self._people(text)

    def mentions(self, text: str) -> list[Mention]:
        """Return the non-overlapping mentions in `text`, sorted by position."""
        covered, accepted = bytearray(len(text)), []
        for mention in self._candidates(text):
            if not any(covered[mention.start : mention.end]):
                covered[mention.start : mention.end] = b"\1" * (
                    mention.end - mention.start
                )
                accepted.append(mention)
        return sorted(accepted)

    def mentions_in(self, texts: pa.Array) -> list[list[Mention]]:
        """Return the mentions in each text. A vectorized prefilter skips texts that can't match."""
        candidate_mask = pc.match_substring_regex(texts, self.clue).to_pylist()
        return [
            self.mentions(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
