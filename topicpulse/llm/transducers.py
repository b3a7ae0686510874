"""Text deobfuscation rules that track the source offsets of each output character."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

# Cyrillic letters, Greek letters and punctuation, each paired with their ASCII lookalikes.
_HOMOGLYPHS = (
    ("АВСЕНІЈКМОРЅТХУасԁеһіјорѕху", "ABCEHIJKMOPSTXYacdehijopsxy"),
    ("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖαικορν", "ABEHIKMNOPTXYZaikopv"),
    ("‐‑‒–−。·", "-----.."),
)

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"),
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
)
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_HOMOGLYPH_TO_ASCII = dict(
    pair for script in _HOMOGLYPHS for pair in zip(*script, strict=True)
)
_NAME_TO_DIGIT = {
    name: str(digit) for names in _DIGIT_NAMES for digit, name in enumerate(names)
}


@dataclass(frozen=True)
class Rewrite:
    """Rewritten `text` and its `edits`, as (output start, output end, source start, source end)."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text back to its span in the source text."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.edits, position, key=lambda edit: edit[0]) - 1
        _, end, source_start, source_end = (
            self.edits[index] if index >= 0 else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each `token` match inside a `scope` match with `output(match)`.

    By default, the whole scope is replaced. `scope` must be valid in both Python and RE2 (no
    lookarounds), because RE2 prefilters for the few texts that any transducer would change.
    """

    scope: str
    output: Callable[[re.Match], str]
    token: str = "(?s).+"

    def apply(self, text: str) -> Rewrite:
        """Rewrite `text` in one pass from left to right."""
        token_pattern = re.compile(self.token, re.ASCII)
        parts = []
        edits = []
        source_pos = 0
        output_pos = 0
        for scope_match in re.finditer(self.scope, text, re.ASCII):
            for match in token_pattern.finditer(text, *scope_match.span()):
                replacement = self.output(match)
                if replacement != match[0]:
                    parts += text[source_pos : match.start()], replacement
                    start = output_pos + match.start() - source_pos
                    source_pos = match.end()
                    output_pos = start + len(replacement)
                    edits.append((start, output_pos, *match.span()))
        return Rewrite("".join([*parts, text[source_pos:]]), edits)


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalized if normalized.isascii() else character


def _unescape_match(match: re.Match) -> str:
    return html.unescape(unquote(match[0]))


def _decode_spelled_digits(match: re.Match) -> str:
    if match["name"]:
        return _NAME_TO_DIGIT[match["name"].lower()] * _REPEAT_COUNTS.get(
            (match["times"] or "").lower(), 1
        )
    return "+" if match["plus"] else "." if match["dot"] else ""


def _letter_to_digit(match: re.Match) -> str:
    return "0" if match[0] in "Oo" else "1"


def _decode_email_separator(match: re.Match) -> str:
    return "@" if re.search(_AT_PATTERN, match[0], re.IGNORECASE) else "."


_DIGIT_NAME_PATTERN = "|".join(_NAME_TO_DIGIT)
_REPEAT_PATTERN = "|".join(_REPEAT_COUNTS)
_AT_PATTERN = "@|at|arobase|arroba"
_DOT_PATTERN = "dot|point|punkt|punto"
_SPELLED_DIGIT_PATTERN = rf"(?:(?:{_REPEAT_PATTERN}) )?(?:{_DIGIT_NAME_PATTERN})\b"
_DIGIT_SEPARATOR_PATTERN = rf"(?: (?:{_DOT_PATTERN}) |[ ,-]{{1,3}})"
_NUMERALS_PATTERN = rf"(?:[0-9]+{_DIGIT_SEPARATOR_PATTERN}){{0,8}}"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"
_LOCAL_PART_PATTERN = "[a-z0-9._%+-]{1,64}"

HOMOGLYPH_NORMALIZER = Transducer("[^\\x00-\\x7f\u00c0-\u024f]", _normalize_character)
ESCAPE_DECODER = Transducer(
    "(?i:&#[0-9]{2,3};|&#x[0-9a-f]{2};|&(?:commat|period|plus);|%(?:40|2b|2e))",
    _unescape_match,
)
BRACKETED_SYMBOL_NORMALIZER = Transducer(
    rf"(?i: {{0,3}}[\[({{<] ?(?:{_AT_PATTERN}|{_DOT_PATTERN}|\.) ?[\])}}>] {{0,3}})",
    _decode_email_separator,
)
DIGIT_LOOKALIKE_NORMALIZER = Transducer(
    r"\b(?:[0-9]{1,19}[OoIl]|[OoIl]{1,3}[0-9])[0-9OoIl]{0,19}\b",
    _letter_to_digit,
    "[OoIl]",
)
# Require at least two spelled-out digits, since a single one next to a number is ordinary prose.
SPELLED_DIGIT_NORMALIZER = Transducer(
    rf"(?i:(?:\bplus |\+ ?)?\b{_NUMERALS_PATTERN}{_SPELLED_DIGIT_PATTERN}{_DIGIT_SEPARATOR_PATTERN}{_NUMERALS_PATTERN}{_SPELLED_DIGIT_PATTERN}"
    rf"(?:{_DIGIT_SEPARATOR_PATTERN}(?:{_SPELLED_DIGIT_PATTERN}|[0-9]+))*)",
    _decode_spelled_digits,
    rf"(?i)(?:(?P<times>{_REPEAT_PATTERN}) )?(?P<name>{_DIGIT_NAME_PATTERN})\b|(?P<plus>plus)|(?P<dot>{_DOT_PATTERN})|[ ,-]",
)
SPELLED_IP_NORMALIZER = Transducer(
    rf"(?i:\b[0-9]{{1,3}}(?: (?:{_DOT_PATTERN}|\.) [0-9]{{1,3}}){{3}}\b)",
    _decode_email_separator,
    " [^ 0-9]+ ",
)
# A bare "at" is a common word, so match it only in uppercase or before a spelled-out "dot".
SPELLED_EMAIL_NORMALIZER = Transducer(
    rf"(?i:\b{_LOCAL_PART_PATTERN}(?: dot {_LOCAL_PART_PATTERN}){{0,4}}"
    rf"(?:(?: at |@| @ ){_DOMAIN_LABEL_PATTERN}(?: (?:dot|\.) {_DOMAIN_LABEL_PATTERN})+| @ {_DOMAIN_LABEL_PATTERN}\.[a-z]{{2}}))"
    rf"|[a-z0-9] AT {_DOMAIN_LABEL_PATTERN}\.[a-z]{{2}}",
    _decode_email_separator,
    r"(?i) (?:at|@|dot|\.) ",
)

STANDARD_CHAIN = (
    HOMOGLYPH_NORMALIZER,
    ESCAPE_DECODER,
    DIGIT_LOOKALIKE_NORMALIZER,
    SPELLED_DIGIT_NORMALIZER,
    BRACKETED_SYMBOL_NORMALIZER,
    SPELLED_IP_NORMALIZER,
    SPELLED_EMAIL_NORMALIZER,
)
