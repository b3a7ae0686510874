"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs in two passes: on the original text, and after a chain of transducers has normalised
homoglyphs, spelled-out digits and "at"/"dot" obfuscation. Spans from the second pass are mapped
back through the chain, so all offsets refer to the original text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from topicpulse.llm.arrays import iter_chunks
from topicpulse.llm.columns import select_id_and_text
from topicpulse.llm.transducers import STANDARD_CHAIN, Transducer

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Matching only from the first digit of a run keeps the search linear.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_THREE_LETTERS_PATTERN = re.compile("[A-Za-z]{3}")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII match from code point offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(
    documents: DataFrame,
    redact: bool = False,
    chain: Sequence[Transducer] = STANDARD_CHAIN,
) -> DataFrame:
    """Return `doc_id` and PII `spans` (`kind`, `start`, `end`, `disguised`) for each input row.

    Spans are ordered by kind and start offset. If `redact` is set, the result also includes `text`
    with each span replaced by a tag such as `[EMAIL]`. Spans of different kinds may overlap, in
    which case they are merged into one redaction.

    Rows are processed independently without a shuffle, so duplicate rows and null ids are
    preserved. Null text is treated as empty and has no spans. Texts of any length are scanned in
    full, in linear time. Empty input gives an empty result, and other columns are ignored.
    """
    schema = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})
    schema = schema.append(pa.field("text", pa.string())) if redact else schema

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            normalise_mask = pa.repeat(False, chunk.num_rows)
            for transducer in chain:
                normalise_mask = pc.or_(
                    normalise_mask,
                    pc.match_substring_regex(chunk["text"], transducer.scope),
                )
            texts = chunk["text"].to_pylist()
            spans = [
                find_spans(text, chain if should_normalise else ())
                for text, should_normalise in zip(texts, normalise_mask.to_pylist())
            ]
            redacted = [list(map(_redact_spans, texts, spans))] if redact else []
            yield pa.record_batch([chunk["doc_id"], spans, *redacted], schema=schema)

    return select_id_and_text(documents).mapInArrow(
        scan_batches, from_arrow_schema(schema)
    )


def find_spans(text: str, chain: Sequence[Transducer] = STANDARD_CHAIN) -> list[Span]:
    """Return plain PII spans, plus obfuscated ones not already covered by spans of that kind."""
    spans = list(_find_plain_spans(text))
    rewrites, normalised = [], text
    for transducer in chain:
        rewrites.append(transducer.apply(normalised))
        normalised = rewrites[-1].text
    if normalised == text:
        return spans

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end

    candidates = [
        (kind, *to_source_span(start, end))
        for kind, start, end, _ in _find_plain_spans(normalised)
    ]
    # Spelled-out digits can match as a phone number without a leading plus sign.
    number_spans = (
        to_source_span(*match.span())
        for match in _CARD_PATTERN.finditer(normalised)
        if _is_phone_number(match[0])
    )
    candidates += [
        ("phone", start, end)
        for start, end in number_spans
        if _THREE_LETTERS_PATTERN.search(text, start, end)
    ]

    covered = {kind: bytearray(len(text)) for kind in KINDS}
    plain_count = len(spans)
    for index, (kind, start, end, *_) in enumerate(spans + candidates):
        if index >= plain_count and 0 in covered[kind][start:end]:
            spans.append(Span(kind, start, end, disguised=True))
        covered[kind][start:end] = b"\x01" * (end - start)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind, dropping any that fail validation."""
    previous_end = 0
    for match in _DOMAIN_PATTERN.finditer(text):
        start = match.start()
        while start > previous_end and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < match.start():
            previous_end = match.end()
            yield Span("email", start, previous_end)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    ):
        valid_matches = (
            match for match in pattern.finditer(text) if is_valid(match[0])
        )
        yield from (Span(kind, *match.span()) for match in valid_matches)


def _is_ip_address(spelled: str) -> bool:
    octets = (octet.lstrip("0") for octet in spelled.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(spelled: str) -> bool:
    digits = [int(character) for character in reversed(spelled) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(spelled: str) -> bool:
    return 9 <= sum(map(str.isdigit, spelled)) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
