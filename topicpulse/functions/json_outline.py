"""Prune valid JSON that Spark's parser rejects down to the fields read downstream.

Spark's parser is recursive, limits the length of numbers, keys and strings, and rejects duplicate
keys by default, so it can fail on valid documents.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Container

from pyspark import cloudpickle

# Pickle by value because this runs on executors, which may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(
    r"""(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<atom>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|[^ \t\r\n]"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_MAX_OUTPUT_DEPTH = 2
# Longer integers cannot fit in a bigint, and Spark's parser rejects longer keys.
_MAX_NUMBER_LENGTH = 100
_MAX_KEY_LENGTH = 50_000


def prune_json(text: str, include_keys: Container[str] | None = None) -> str | None:
    """Return the top two levels of `text`, or None if it is not exactly one JSON value.

    Arrays and deeper objects are emptied, and duplicate keys keep their last value. If given,
    `include_keys` selects the keys to keep. All input is validated, at any depth, without recursion.
    """
    bracket_stack: list[str] = []
    members_by_depth: list[dict[str, str]] = [{} for _ in range(_MAX_OUTPUT_DEPTH + 1)]
    key_by_depth = [""] * (_MAX_OUTPUT_DEPTH + 1)
    expected, can_close, value = "value", False, None
    for match in _TOKEN_PATTERN.finditer(text):
        token, depth = match[0], len(bracket_stack)
        within_max_depth = depth <= _MAX_OUTPUT_DEPTH
        if can_close and depth and token == _CLOSING_BRACKETS[bracket_stack[-1]]:
            members = members_by_depth[depth].items() if within_max_depth else ()
            body = ",".join(f"{json.dumps(key)}:{member}" for key, member in members)
            value = bracket_stack.pop() + body + token
            depth = depth - 1
        elif expected == "value" and match.lastgroup:
            value = (
                "0.5" if match["atom"] and len(token) > _MAX_NUMBER_LENGTH else token
            )
        else:
            can_close = expected == "value" and token in _CLOSING_BRACKETS
            if can_close:
                bracket_stack.append(token)
                if depth < _MAX_OUTPUT_DEPTH:
                    members_by_depth[depth + 1] = {}
            if can_close or token == expected == ",":
                expected = "name" if bracket_stack[-1] == "{" else "value"
            elif token == expected == ":":
                expected = "value"
            elif expected == "name" and match["string"]:
                expected = ":"
                if within_max_depth:
                    key_by_depth[depth] = json.loads(token)
            else:
                return None
            continue
        if 0 < depth <= _MAX_OUTPUT_DEPTH and bracket_stack[-1] == "{":
            key = key_by_depth[depth]
            if len(key) <= _MAX_KEY_LENGTH and (
                include_keys is None or key in include_keys
            ):
                members_by_depth[depth][key] = value
        expected = "," if depth else "end"
        can_close = True
    return value if expected == "end" else None
