"""Transducers that deobfuscate identifiers while tracking each character's source offset."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# (start, end, replacement) for a span of text.
Edit = tuple[int, int, str]

# Maps Cyrillic and Greek letters, and some punctuation, to their ASCII homoglyphs.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij", strict=True)),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。", "-----.", strict=True)),
}
_SUSPICIOUS_CHARACTER = r"[^\x00-\x7F\xC0-\xFF]"
_NUMERIC_CHAR_REFERENCE = r"&#(?:([0-9]{1,7})|[xX]([0-9A-Fa-f]{1,6}));"
_SPACED_CHARACTERS = re.compile(r"(?<!\S)[A-Za-z0-9](?: [A-Za-z0-9@._+-](?!\w))++")

# ASCII letters that resemble digits.
_DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")
_DIGITS_AND_HOMOGLYPHS = re.compile(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b")

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME = "|".join(_DIGIT_BY_NAME)
_NUMBER_SEPARATOR = r"(?:[ ,.()\[\]{}-]|dot|point|punkt|punto){1,5}"
_NUMBER_PART = rf"\b(?:{_DIGIT_NAME}|[0-9]+)\b"
_NUMBER = re.compile(
    rf"(?i)(\bplus |\+ )?{_NUMBER_PART}(?:{_NUMBER_SEPARATOR}{_NUMBER_PART})*+"
)
_SPELLED_DIGIT = re.compile(
    rf"(?i)\b({_DIGIT_NAME})\b(?:[ ,-]{{1,2}}(?={_NUMBER_PART}))?"
)
_REPEATED_DIGIT = rf"(?i:\b(?:(double)|triple)[ -]({_DIGIT_NAME}|[0-9])\b)"

_OPENING = r" {0,3}[\[({<] ?"
_CLOSING = r" ?[\])}>] {0,3}"
_OBFUSCATED_AT = rf"{_OPENING}(?:at|@|arroba|arobase){_CLOSING}| (?:@|arroba|arobase) |_at_|-at-|&commat;|%40"
_OBFUSCATED_DOT = rf"{_OPENING}(?:dot|\.|point|punkt|punto){_CLOSING}| (?:dot|\.|punkt|punto) |_dot_|-dot-|&period;"
# Common top-level domains. The plain word "at" is treated as "@" only before a host that ends in one.
_TLD = "com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|ch|nl|ca|au|ru|example"
_DNS_LABEL = r"[a-z0-9-]{1,63}"
_HOST = rf"(?:{_DNS_LABEL}(?:\.|{_OBFUSCATED_DOT})){{1,8}}(?:{_TLD})\b"
_SEPARATOR = re.compile(
    rf"(?i)(?P<at>{_OBFUSCATED_AT})|{_OBFUSCATED_DOT}|(?<=[0-9]) point (?=[0-9])| at (?!the )(?=(?P<host>{_HOST}))"
)
_LOCAL_PART_END = re.compile(r"(?i)[a-z][._0-9][a-z0-9._]*(?<!\.)\Z")


def decode_references(text: str) -> Iterator[Edit]:
    """Decode numeric character references in the ASCII range, which web pages use to obfuscate addresses."""
    for match in re.finditer(_NUMERIC_CHAR_REFERENCE, text):
        if (code_point := int(match[1]) if match[1] else int(match[2], 16)) < 128:
            yield *match.span(), chr(code_point)


def _normalize_character(character: str) -> str:
    if character in _HOMOGLYPHS:
        return _HOMOGLYPHS[character]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def fold_characters(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width and styled characters and Unicode digits to ASCII; drop invisible characters."""
    for match in re.finditer(_SUSPICIOUS_CHARACTER, text):
        if (normalized := _normalize_character(match[0])) != match[0]:
            yield *match.span(), normalized


def close_gaps(text: str) -> Iterator[Edit]:
    """Remove the spaces from email addresses written with a space between characters."""
    for match in _SPACED_CHARACTERS.finditer(text):
        if " @ " in match[0]:
            yield from (
                (offset, offset + 1, "")
                for offset in range(match.start() + 1, match.end(), 2)
            )


def fold_letters_in_numbers(text: str) -> Iterator[Edit]:
    """Replace letters that resemble 0 or 1 with digits in otherwise numeric words."""
    for match in _DIGITS_AND_HOMOGLYPHS.finditer(text):
        for offset, character in enumerate(match[0], match.start()):
            if character.isalpha():
                yield offset, offset + 1, character.translate(_DIGIT_HOMOGLYPHS)


def repeat_digits(text: str) -> Iterator[Edit]:
    """Expand "double" or "triple" followed by a digit into two or three copies of that digit."""
    for match in re.finditer(_REPEATED_DIGIT, text, re.ASCII):
        yield *match.span(), " ".join([match[2]] * (2 if match[1] else 3))


def write_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits within a number to numerals, and a leading "plus" to "+".

    A single digit word, or two words for 1, is left unchanged: next to a number these are usually ordinary words.
    """
    for number in _NUMBER.finditer(text):
        if number[1]:
            yield *number.span(1), "+"
        digit_matches = _SPELLED_DIGIT.finditer(text, *number.span())
        edits = [
            (*match.span(), _DIGIT_BY_NAME.get(match[1].lower(), match[0]))
            for match in digit_matches
        ]
        if len(edits) > 2 or (
            len(edits) == 2 and any(digit != "1" for _, _, digit in edits)
        ):
            yield from edits


def write_separators(text: str) -> Iterator[Edit]:
    """Replace obfuscated at signs and dots with "@" and ".".

    To avoid false positives such as "on sale at example.com", the plain word "at" needs a second signal: uppercase
    "AT", an obfuscated dot in the host, or a preceding word that looks like an email local part.
    """
    for match in _SEPARATOR.finditer(text):
        if (host := match["host"]) is None:
            yield *match.span(), "@" if match["at"] else "."
        elif (
            match[0].isupper()
            or re.search(_OBFUSCATED_DOT, host, re.IGNORECASE)
            or _LOCAL_PART_END.search(text, max(match.start() - 64, 0), match.start())
        ):
            yield *match.span(), "@"


class Transducer(NamedTuple):
    """A function that yields edits in text order, and an RE2 prefilter pattern matching every text it would edit."""

    edits: Callable[[str], Iterable[Edit]]
    cue: str


TRANSDUCERS = (
    Transducer(decode_references, _NUMERIC_CHAR_REFERENCE),
    Transducer(fold_characters, _SUSPICIOUS_CHARACTER),
    Transducer(close_gaps, " @ "),
    Transducer(fold_letters_in_numbers, r"\b(?:[0-9]+[OoIl]|[OoIl]+[0-9])[0-9OoIl]*\b"),
    Transducer(repeat_digits, _REPEATED_DIGIT),
    Transducer(
        write_digits,
        rf"(?i:(?:plus |\+ |\b(?:{_DIGIT_NAME}){_NUMBER_SEPARATOR}){_NUMBER_PART})",
    ),
    Transducer(
        write_separators,
        rf"(?i:{_OBFUSCATED_AT}|{_OBFUSCATED_DOT}|[0-9] point | at [a-z0-9-]+\.[a-z0-9-])",
    ),
)


class RewrittenText:
    """Text with a transducer's edits applied, and an offset mapping back to the source."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        parts, source_offset, output_length = [], 0, 0
        self._starts, self._edits = [0], [(0, 0, 0)]
        for start, end, replacement in edits:
            parts += source[source_offset:start], replacement
            self._starts.append(output_length + start - source_offset)
            source_offset = end
            output_length = self._starts[-1] + len(replacement)
            self._edits.append((output_length, start, end))
        self.text = "".join(parts) + source[source_offset:]

    def _origin(self, offset: int) -> tuple[int, int]:
        replacement_end, start, end = self._edits[
            bisect_right(self._starts, offset) - 1
        ]
        delta = offset - replacement_end
        return (start, end) if delta < 0 else (end + delta, end + delta + 1)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to its source span."""
        return self._origin(start)[0], self._origin(end - 1)[1]
