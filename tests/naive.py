"""Naive reference implementations of the row-level rules, used to verify the Spark expressions."""

from __future__ import annotations

import json
import math
import re
import string
import unicodedata


def clean(text: str) -> str:
    filtered = "".join(
        c for c in text if c in string.ascii_letters + "#[" or c.isspace()
    )
    return re.sub(r"\s+", " ", filtered)


def tokens(text: str) -> list[str]:
    return clean(text).lower().split()


def tracking_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall(r"#?[A-Za-z0-9_]+", text)]


def normalized_words(text: str) -> list[str]:
    decomposed = unicodedata.normalize("NFD", text)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return [word.lower() for word in re.findall("[A-Za-z]+", unaccented)]


def compound(text: str, lexicon: list[tuple[str, str, float]]) -> float:
    entry_by_token = {token: (kind, valence) for token, kind, valence in lexicon}
    words = [token for token in tokens(text) if len(token) > 1]
    entries = [entry_by_token.get(word, (None, 0.0)) for word in words]
    but_index = words.index("but") if "but" in words else None
    total = 0.0
    for index, (kind, value) in enumerate(entries):
        if kind != "word":
            continue
        preceding = reversed(entries[max(index - 3, 0) : index])
        for (preceding_kind, strength), weight in zip(preceding, (1, 0.95, 0.9)):
            if preceding_kind == "modifier":
                value += ((value > 0) - (value < 0)) * strength * weight
            elif preceding_kind == "negator":
                value *= -0.74
        total += value * (1 if but_index is None else 0.5 if index < but_index else 1.5)
    return round(total / math.sqrt(total * total + 15), 4)


def rejection_reason(value: str | None) -> str | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    if value is None or not value.strip(" \t\r\n"):
        return "empty"
    try:
        message = json.loads(value, parse_constant=reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(message, dict):
        return "not_object"
    if "text" not in message:
        return "no_text"
    if not isinstance(message["text"], str):
        return "bad_text"
    return None if isinstance(message.get("user"), dict) else "no_user"
