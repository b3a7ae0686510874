"""Tests for data mixture targets, sampling and training positions."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.samples import to_multiset, documents, generate_text
from topicpulse.llm.curriculum import (
    STANDARD_MIXTURE,
    Mixture,
    Schedule,
    mix_documents,
    plan_curriculum,
)


def reference_source_targets(sizes, weights, budget):
    capped = set()
    while True:
        remaining = budget - sum(2 * sizes[source] for source in capped)
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 2 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(scale * weights[source], 2 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def test_targets_are_capped_redistributed_and_met(spark):
    counts = {"": 30, "Z": 60, "a": 400, "é": 5, "￿": 100, "😀": 50, None: 200}
    rows = [
        (n, generate_text(n, 1 + n % 9), None, source)
        for source in counts
        for n in range(counts[source])
    ]
    rows += [
        (None, "no id", None, "a"),
        (1, None, None, "a"),
        (2, "", None, None),
        *[rows[100]] * 20,
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_source_targets(
        sizes, dict(zip(counts, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )

    plan = plan_curriculum(documents(spark, rows), STANDARD_MIXTURE).collect()
    assert len(plan) == len(rows)
    sampled_sizes = Counter()
    for entry in plan:
        source = entry.row.source
        assert (entry.source_size, entry.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert len(entry.positions) <= 2 * (entry.size > 0)
        sampled_sizes[source] += entry.size * len(entry.positions)
    assert sampled_sizes == pytest.approx(targets, abs=4.5)
    assert to_multiset(
        plan_curriculum(documents(spark, rows[::-1], 7), STANDARD_MIXTURE)
    ) == to_multiset(plan)


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {
        "rising": Schedule.ramp(0, 2),
        "late": Schedule(((0, 0), (0.5, 0), (0.5, 2), (1, 2))),
        None: Schedule.ramp(2, 0),
    }
    rows = [
        (n, "two words", None, source)
        for source in [*schedules, "unlisted"]
        for n in range(50)
    ]
    docs = documents(spark, rows)
    mixture = Mixture(schedules, budget=0.75)
    quantiles = [(n + 0.5) / 50 for n in range(50)]
    expected = {
        "rising": [q**0.5 for q in quantiles],
        "late": [0.5 + q / 2 for q in quantiles],
        None: [1 - (1 - q) ** 0.5 for q in quantiles],
        "unlisted": [],
    }
    plan = plan_curriculum(docs, mixture).collect()
    for source, positions in expected.items():
        actual = sorted(
            p for entry in plan if entry.row.source == source for p in entry.positions
        )
        assert actual == pytest.approx(positions)

    mixed_df = mix_documents(docs, mixture)
    assert mixed_df.columns == docs.columns
    positions_by_row = {entry.row: entry.positions for entry in plan}
    assert [positions_by_row[row] for row in mixed_df.collect()] == sorted(
        filter(None, positions_by_row.values())
    )


def test_handles_empty_input_zero_size_sources_and_very_long_texts(spark):
    assert mix_documents(documents(spark, []), STANDARD_MIXTURE).collect() == []
    zero_size_plan = plan_curriculum(
        documents(spark, [(1, None), (2, " ")]), STANDARD_MIXTURE
    )
    assert to_multiset(zero_size_plan.drop("row")) == to_multiset([(0, 0, 0.0, [])] * 2)
    long_entry = plan_curriculum(
        documents(spark, [(1, "word " * 1_000_000)]), STANDARD_MIXTURE
    ).first()
    assert (long_entry.size, long_entry.target, len(long_entry.positions)) == (
        1_000_000,
        1_500_000,
        1,
    )


def test_schedule_must_cover_entire_training_run():
    with pytest.raises(ValueError, match="time 1"):
        Schedule(((0, 1), (0.5, 1)))
