"""Tests for secret scanning. All credentials here are random, synthetic test values."""

from __future__ import annotations

import hashlib
import random
import string

import pytest

from tests.llm.samples import (
    to_multiset,
    documents,
    generate_language_text,
    generate_text,
)
from topicpulse.llm.secret_scan import find_candidates, scan_secrets, train_secret_model
from topicpulse.operators.frames import create_literal_df

FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)


def finding(seed):
    """Generate a labelled credential, or a false positive that differs from it in one feature."""
    rng = random.Random(seed)
    alphabet = rng.choice([string.ascii_letters + string.digits, "0123456789abcdef"])
    random_value = "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
    key_name = rng.choice(["api_key", "TOKEN", "password"])
    placeholder = "_".join(
        rng.choices(["your", "secret", "here", "example", "value"], k=4)
    )
    word = generate_language_text("aa", seed, 12).replace(" ", "")
    return [
        (f'{key_name} = "', random_value, '"', "src/app.py", True),
        (f"{key_name}=", random_value, "", None, True),
        (f'{key_name} = "', placeholder, '"', "src/app.py", False),
        ('commit = "', random_value, '"', "src/app.py", False),
        (f'{key_name} = "', random_value, '"', "tests/fixtures.py", False),
        ("a long word such as ", word, " in prose", None, False),
    ][seed % 6]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, None, None, True),
        ("", "", "", "", False),
        ("", "x" * 20, "", "", None),
    ]
    return train_secret_model(
        create_literal_df(
            spark, [*map(finding, range(900)), *invalid_rows], FINDINGS_SCHEMA
        )
    )


def test_detects_held_out_secrets_and_filters_false_positives(spark, model):
    cases = {seed: finding(seed) for seed in range(1000, 1300)}
    rows = [(seed, "".join(case[:3]), None, case[3]) for seed, case in cases.items()]
    docs = documents(spark, rows)
    assert find_candidates(docs).count() == len(cases)
    result = scan_secrets(docs, model)
    detected_ids = {row.doc_id for row in result.collect()}
    assert len(detected_ids ^ {seed for seed, case in cases.items() if case[4]}) <= 3
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "UDF"))


def test_handles_edge_case_rows_and_offsets_in_very_long_texts(spark, model):
    before, value, after, _, _ = finding(6000)
    line = before + value + after
    prefix = f"😀 {generate_text(1, 200_000)} {'x' * 100_000}\n"
    rows = [
        (1, None),
        (2, ""),
        (None, line),
        (3, line),
        (3, line),
        (4, f"{prefix}{line}\n{line}"),
    ]
    line_starts = [(None, 0), (3, 0), (4, len(prefix)), (4, len(prefix + line) + 1)]
    digest = hashlib.sha256(value.encode()).hexdigest()
    assert to_multiset(
        scan_secrets(documents(spark, rows), model).drop("probability")
    ) == to_multiset(
        (
            doc_id,
            "",
            start + len(before),
            start + len(before + value),
            value[:4],
            digest,
        )
        for doc_id, start in line_starts
    )
    assert scan_secrets(documents(spark, []), model).collect() == []


def test_candidate_context_includes_long_key_name(spark):
    docs = documents(spark, [(1, "SERVICE_ACCOUNT_PASSWORD: 'n0t-Re4l!' # rotate")])
    last_candidate = find_candidates(docs).orderBy("start").collect()[-1]
    assert last_candidate[4:] == (
        "n0t-Re4l!",
        "SERVICE_ACCOUNT_PASSWORD: '",
        "' # rotate",
    )


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both labels"):
        train_secret_model(create_literal_df(spark, [finding(0)], FINDINGS_SCHEMA))
