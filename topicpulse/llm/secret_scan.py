"""Detect credentials with a broad regex, then filter out false positives with a random forest.

A candidate is any long unbroken token, or a shorter value in an assignment. The features cover its
length, character class transitions, dictionary word coverage, file path and surrounding words.
Scanning uses only SQL functions, including for model inference.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import document_key, text_or_empty
from topicpulse.llm.forest import train_forest
from topicpulse.operators.frames import top_n_per_group, with_column_no_pushdown

# Words that are common in identifiers and placeholders but rare in generated credentials.
DICTIONARY = (
    "access account add admin api application array auth base buffer build cache change check "
    "class client code config connection content context controller count create data default "
    "delete demo dummy element enter env error event example exception factory fake field file "
    "format function get goes handler here http index info input insert instance interface item "
    "key length list load local main manager max message method model name node none null number "
    "object option output package param password path placeholder process property provider "
    "public query read redacted replace request resource response result sample secret server "
    "service session set size source state string system table test text time todo token type "
    "update user util value version view with write xxx your "
).split()

_CONTEXT_LENGTH = 40
# List the characters explicitly so that Java matches the class with a bit set.
_TOKEN_CHAR_PATTERN = f"[{string.ascii_letters}{string.digits}+/_\\-]"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[:=]["']|[:=] ["'])[^\s"']{8,}+(?=["'])"""
_CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR_PATTERN})(?:{_ASSIGNED_VALUE_PATTERN}|{_TOKEN_CHAR_PATTERN}{{16,}}+={{0,2}}(?!{_TOKEN_CHAR_PATTERN}))"

_SECRET_KEYWORD_PATTERN = "(?i)secret|token|passw|pwd|credential|bearer|auth|key"
_BENIGN_KEYWORD_PATTERN = (
    r"(?i)commit|sha[0-9]|md5|hash|checksum|digest|etag|integrity|revision|uuid|\bid\b|_id\b"
    "|example|sample|dummy|fake|placeholder|public"
)
_EXAMPLE_PATH_PATTERN = r"(?i)test|spec|fixture|example|sample|docs?/|readme|\.md$|lock"
_CONFIG_PATH_PATTERN = (
    r"(?i)\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|properties|tf)$"
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest, serialized as a plain-text SQL expression over the features."""

    probability_sql: str


def train_secret_model(
    findings: DataFrame,
    samples_per_label: int = 5000,
    num_trees: int = 24,
    max_depth: int = 7,
) -> SecretModel:
    """Train on labelled `findings`: `value`, `before`, `after`, `path` and boolean `is_secret`.

    `find_candidates` returns all of these columns except `is_secret`. At most `samples_per_label`
    distinct findings per label are sampled by hash. Rows with a null value or label are skipped,
    and a null context or path is treated as empty. Raises `ValueError` if either class is missing.
    """
    context_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("before", "after", "path")
    ]
    labelled_df = findings.select(
        "value", *context_columns, F.col("is_secret").cast("boolean").alias("label")
    )
    labelled_df = labelled_df.where(
        (F.col("value") != "") & F.col("label").isNotNull()
    ).distinct()
    sample_df = top_n_per_group(
        labelled_df, ["label"], [F.xxhash64(*labelled_df.columns)], samples_per_label
    )
    features = _feature_columns()
    return SecretModel(
        train_forest(
            sample_df.withColumns(features), list(features), num_trees, max_depth
        )
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate whose `probability` of being a secret is at least `threshold`.

    The `doc_id`, `path`, `start` and `end` columns come from `find_candidates`, which also
    documents the edge cases. The secret itself is omitted: `hint` holds its first four characters
    and `sha256` its digest.
    """
    candidates_df = find_candidates(documents, path).withColumns(_feature_columns())
    scored_df = with_column_no_pushdown(
        candidates_df, "probability", F.expr(model.probability_sql)
    )
    return scored_df.where(F.col("probability") >= threshold).select(
        *("doc_id", "path", "start", "end"),
        F.substring("value", 1, 4).alias("hint"),
        F.sha2("value", 256).alias("sha256"),
        "probability",
    )


def find_candidates(documents: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return one row per candidate: `doc_id`, `path`, `start`, `end`, `value`, `before`, `after`.

    Offsets are 0-based code point positions, with `end` exclusive. Null or empty text has no
    candidates, and long texts are scanned in full. A null path is treated as empty and a null
    `doc_id` is preserved. Rows with the same id, path and text are deduplicated. Empty input gives
    an empty result, and other columns are ignored.
    """
    path = F.col(path) if isinstance(path, str) else path
    texts_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        document_key().alias("key"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        text_or_empty().alias("text"),
    )
    matches_df = with_column_no_pushdown(
        texts_df, "values", F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)
    )
    split_df = with_column_no_pushdown(
        matches_df.where(F.size("values") > 0),
        "gaps",
        F.split("text", _CANDIDATE_PATTERN),
    )

    def concat_segments(*segments: tuple[str, int]) -> Column:
        return F.concat_ws(
            "", *(F.get(name, F.col("number") + offset) for name, offset in segments)
        )

    before = F.right(
        concat_segments(("gaps", -1), ("values", -1), ("gaps", 0)),
        F.lit(_CONTEXT_LENGTH),
    )
    after = F.left(
        concat_segments(("gaps", 1), ("values", 1), ("gaps", 2)), F.lit(_CONTEXT_LENGTH)
    )
    candidates_df = split_df.select(
        "*", F.posexplode("values").alias("number", "value")
    ).select(
        *("doc_id", "key", "path", "number", "value"),
        before.alias("before"),
        after.alias("after"),
        F.length(concat_segments(("gaps", 0), ("values", 0))).alias("advance"),
    )
    end = F.sum("advance").over(Window.partitionBy("key", "path").orderBy("number"))
    return candidates_df.distinct().select(
        *("doc_id", "path"),
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        *("value", "before", "after"),
    )


def _feature_columns() -> dict[str, Column]:
    value = F.col("value")
    before = F.col("before")
    length = F.length("value")

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    words_longest_first = sorted(DICTIONARY, key=len, reverse=True)
    line_prefix = F.regexp_extract(before, r"[^\n]*\z", 0)
    line_context = F.concat_ws(
        " ", line_prefix, F.regexp_extract("after", r"\A[^\n]*", 0)
    )
    preceding_word = F.regexp_extract(line_prefix, r"([\w-]*)\W*\z", 1)
    features = {
        "value_length": length,
        "digit_share": match_coverage("[0-9]+"),
        "upper_share": match_coverage("[A-Z]+"),
        "symbol_share": match_coverage("[^A-Za-z0-9]+"),
        "vowel_share": match_coverage("(?i)[aeiou]+"),
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_transitions": match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeated_characters": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": match_coverage(
            "(?i)" + "|".join(map(re.escape, words_longest_first))
        ),
        "is_assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "named_as_secret": preceding_word.rlike(_SECRET_KEYWORD_PATTERN),
        "named_as_harmless": preceding_word.rlike(_BENIGN_KEYWORD_PATTERN),
        "after_secret_word": line_prefix.rlike(_SECRET_KEYWORD_PATTERN),
        "near_harmless_word": line_context.rlike(_BENIGN_KEYWORD_PATTERN),
        "illustrative_path": F.col("path").rlike(_EXAMPLE_PATH_PATTERN),
        "settings_path": F.col("path").rlike(_CONFIG_PATH_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
