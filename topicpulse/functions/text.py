"""Cleaning and tokenization of post text, profile locations and relayed lines."""

from __future__ import annotations

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace other than the ASCII space. Java's \s misses most of it, which would merge words.
_WHITESPACE_CHARACTERS = r"\t-\r\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Character classes on the hot path avoid ranges. Java compiles a list of characters to one bit
# set but a list of ranges to a chain of calls, which makes cleaning about ten times slower.
_TOKEN_CHARACTERS = string.ascii_letters + r"#\["
_ASCII_NOISE = re.escape(
    string.digits + string.punctuation.replace("#", "").replace("[", "")
)
_WORD_CHARACTERS = string.ascii_letters + string.digits + "_"

# Patterns for the characters that cleaning preserves and removes.
_KEEP_PATTERN = rf"([{_TOKEN_CHARACTERS} ]*)"
_NOISE_PATTERN = rf"[{_ASCII_NOISE}]+|[^{_WHITESPACE_CHARACTERS}]"
# Maximum text size for the single-pass fast path in `tokenize`.
_ONE_PASS_BYTES = 512

# No code point at or above this one decomposes to an ASCII letter.
_END_OF_LATIN_LETTERS = 0x2200


def clean_text(text: Column) -> Column:
    """Keep ASCII letters, '#', '[' and whitespace, then collapse whitespace to single spaces.

    Other characters are removed without a separator. Case is preserved and nothing is trimmed:
    'RT @a_b: Go #OMA 2024!' becomes 'RT ab Go #OMA '.
    """
    filtered = F.regexp_replace(text, f"{_KEEP_PATTERN}(?:{_NOISE_PATTERN})?", "$1")
    return F.regexp_replace(filtered, f"[^{_TOKEN_CHARACTERS}]+", " ")


def split_words(text: Column) -> Column:
    """Split `text` on ASCII spaces and drop empty strings."""
    return F.array_remove(F.split(text, " "), "")


def tokenize(text: Column) -> Column:
    """Clean `text` and split it into lowercase tokens, preserving order and duplicates."""
    # Splitting ignores repeated spaces, so one pass is enough: replace other whitespace with the
    # next ASCII space, captured by a lookahead. That lookahead can be quadratic on long text.
    pattern = f"{_KEEP_PATTERN}(?:{_NOISE_PATTERN}|[^ ](?=[^ ]*( )))?"
    one_pass = F.regexp_replace(F.concat(text, F.lit(" ")), pattern, "$1$2")
    cleaned = F.when(F.octet_length(text) <= _ONE_PASS_BYTES, one_pass).otherwise(
        clean_text(text)
    )
    return split_words(F.lower(cleaned))


def is_token(term: Column) -> Column:
    """Check whether `term` is a token that `tokenize` can produce."""
    return term.rlike(r"\A[a-z#\[]+\z")


def long_tokens(tokens: Column) -> Column:
    """Return the tokens with at least two characters."""
    return F.filter(tokens, lambda token: F.octet_length(token) > 1)


def hashtags(tokens: Column) -> Column:
    """Return the distinct tokens consisting of '#' followed by at least one character."""
    return F.array_distinct(
        F.filter(tokens, lambda token: token.startswith("#") & (token != "#"))
    )


def tracking_words(text: Column) -> Column:
    """Tokenize raw text or a tracked term for feed subscription matching.

    Tokens are lowercased runs of ASCII letters, digits and underscores, with an optional leading
    '#'. Unlike in `tokenize`, punctuation acts as a delimiter.
    """
    delimited = F.regexp_replace(
        text, rf"(?s)([{_WORD_CHARACTERS} ]*)(?:(#)|.)?", "$1 $2"
    )
    return F.array_remove(split_words(F.lower(delimited)), "#")


def normalize_location(location: Column) -> Column:
    """Remove '#' from a profile location, apply `clean_text` and lowercase the result."""
    return F.lower(clean_text(F.replace(location, F.lit("#"))))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the `translate` arguments that map characters to their ASCII base letters (NFD)."""
    characters = map(chr, range(0x80, _END_OF_LATIN_LETTERS))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    letters = {
        character: base
        for character, base in bases.items()
        if base in string.ascii_letters
    }
    return "".join(letters), "".join(letters.values())


def folded_words(text: Column) -> Column:
    """Strip accents from `text` and return its runs of ASCII letters in lowercase."""
    unaccented = F.regexp_replace(
        F.translate(text, *_build_accent_table()), r"\p{M}+", ""
    )
    normalized = F.when(F.octet_length(text) == F.length(text), text).otherwise(
        unaccented
    )
    return split_words(
        F.lower(F.regexp_replace(normalized, f"[^{string.ascii_letters}]+", " "))
    )


def format_tagged_line(cleaned_text: Column, region: Column) -> Column:
    """Append a region tag to form a regional relay line, e.g. 'Go OMA [BW]'."""
    return F.concat(cleaned_text, F.lit(" ["), region, F.lit("]"))


def first_tag(line: Column) -> Column:
    """Extract the text from the first '[' to the next bracket or line end. Null if there is no '['.

    A '[' in the post body precedes the region tag and is therefore matched instead.
    """
    return F.substring_index(F.get(F.split(line, r"\[", 3), 1), "]", 1)


def last_tag(line: Column) -> Column:
    """Extract the text between the last '[' and a trailing ']', or null if either is missing."""
    tail = F.substring_index(line, "[", -1)
    return F.when(
        line.contains("[") & line.endswith("]"), F.left(tail, F.length(tail) - 1)
    )


def composite_key(region: Column, topic: Column) -> Column:
    """Build a region-topic display key, e.g. 'IN_Lanterns'. Null if `region` is null."""
    return F.concat(region, F.lit("_"), topic)
