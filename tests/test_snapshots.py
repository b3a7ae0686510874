"""Tests for leader selection and snapshot round trips. Malformed payloads are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_rows,
    timestamp_at,
    make_df,
    make_post,
    collect_sorted_rows,
)
from topicpulse.batch import exports
from topicpulse.operators import totals
from topicpulse.operators.frames import create_literal_df
from topicpulse.operators.payloads import PayloadDecoder
from topicpulse.plans import streams, summaries

PARTIES = ("Conservatives", "Liberals", "NDP")


def decode_bodies(spark, rules, channel, bodies):
    """Decode each payload body into a dict mapping (region, topic) to sentiment."""
    payloads_df = make_df(
        spark,
        "payloads",
        [(n, 1, timestamp_at(), channel, body) for n, body in enumerate(bodies)],
    )
    decoder = PayloadDecoder(rules.tables.topic_dim, rules.tables.region_dim)
    decoded_df = decoder.decode(payloads_df).select("payload_id", F.inline("cells"))
    cells = [{} for _ in bodies]
    for payload_id, region, topic, sentiment in collect_sorted_rows(decoded_df):
        cells[payload_id][region, topic] = sentiment
    validation_results = collect_sorted_rows(
        decoder.check(payloads_df), "payload_id", "accepted"
    )
    assert validation_results == list(enumerate(map(bool, cells)))
    return cells


def test_leader_has_highest_positive_mean_with_ties_broken_by_rank(spark, rules):
    cases = {
        (0.1, 0.5, 0.2): ("Liberals", 0),
        (0.5, 0.5, 0.5): ("Conservatives", 1),
        (0.1, 0.5, 0.5): ("Liberals", 0),
        (-0.2, 0.0, 0.1): ("NDP", 2),
        (0.0, -0.0, 0.0): (None, 3),
        (-0.1, -0.5, -0.2): (None, 3),
    }
    rows = [(n, *cell) for n, means in enumerate(cases) for cell in zip(PARTIES, means)]
    means_df = create_literal_df(
        spark, rows, "region int, topic string, sentiment double"
    )
    leaders_df = totals.find_leaders(
        means_df.join(rules.tables.topic_dim, "topic"), "region"
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(leaders_df, "region", "leader", "leader_code")
    ]
    assert actual == list(cases.values())


def test_form_payload_requires_numeric_value_for_every_topic(spark, rules):
    ndp_cases = {
        "ndp=-1.0": -1.0,
        "ndp=7.": 7.0,
        "ndp=+1e+2": 100.0,
        "n%64p=%2D0%2E5": -0.5,
        "ndp=1&ndp=2&junk=%zz": 1.0,
        "ndp=1e999": float("inf"),
        "ndp=nan&ndp=2": None,
        "ndp=.5": None,
        "ndp=1d": None,
        "ndp=1%0A": None,
        "ndp=1=2": None,
        "ndp=1%": None,
        "NDP=1": None,
        "x=%26ndp=1": None,
    }
    bodies = [f"liberal=0.5&conservative=0&{field}" for field in ndp_cases]
    decoded = decode_bodies(spark, rules, "national", [*bodies, "", None])
    assert [cells.get(("ALL", "NDP")) for cells in decoded] == [
        *ndp_cases.values(),
        None,
        None,
    ]
    assert {len(cells) for cells in decoded} == {0, 3}


def test_json_payload_keeps_only_known_cells_with_numeric_strings(spark, rules):
    cases = {
        '{"ON":{"NDP":"0.5","Greens":"1","Liberals":"nan"},"XX":{"NDP":"1"}}': {
            ("ON", "NDP"): 0.5
        },
        '{"ON":{"NDP":"1","NDP":"2"}}': {("ON", "NDP"): 2.0},
        '{"ON":{"NDP":"1"},"ON":{"Liberals":"3"}}': {("ON", "Liberals"): 3.0},
        '{"ON":{"NDP":0.5}}': {},
        '{"ON":"{\\"NDP\\":\\"1\\"}"}': {},
        '{"ON":{"NDP":"1"}}{}': {},
        '[{"ON":{"NDP":"1"}}]': {},
        '{"ON":': {},
    }
    assert decode_bodies(spark, rules, "regional", list(cases)) == list(cases.values())


def test_national_snapshot_round_trips(spark, rules, dictionary_rows, tmp_path):
    posts = [
        make_post(0, "ndp good"),
        *[make_post(1, "ndp")] * 2999,
        make_post(2, "scheer bad"),
    ]
    data_dir = append_rows(tmp_path, posts=posts, **dictionary_rows)
    fields = dict(zip(PARTIES, ("conservative", "liberal", "ndp")))
    [(*means, body)] = collect_sorted_rows(
        summaries.topic_snapshot_wide(spark, data_dir, fields)
    )
    assert means == [-1.0, 0.0, 1 / 3000]
    assert decode_bodies(spark, rules, "national", [body]) == [
        {("ALL", party): mean for party, mean in zip(PARTIES, means)}
    ]
    formatted_scores = collect_sorted_rows(
        summaries.score_to_text(spark, data_dir), "sentiment_text"
    )
    assert [float(text) for (text,) in formatted_scores] == [-1.0, 1 / 3000]


def test_regional_json_decodes_to_full_grid(spark, rules, tmp_path):
    posts = [
        make_post(1, text, location="Calgary, AB")
        for text in ("ndp good", "ndp", "ndp")
    ]
    snapshot_rows = exports.export_regional_snapshot(
        make_df(spark, "posts", posts), rules, str(tmp_path)
    ).collect()
    grid = {
        (row.region, topic): mean
        for row in snapshot_rows
        for topic, mean in row.means.items()
    }
    [(document,)] = collect_sorted_rows(spark.read.text(str(tmp_path / "document")))

    assert len(grid) == 30
    assert {cell: mean for cell, mean in grid.items() if mean} == {("AB", "NDP"): 1 / 3}
    assert json.loads(document) == {
        row.region: json.loads(row.means_json) for row in snapshot_rows
    }
    assert decode_bodies(spark, rules, "regional", [document]) == [grid]


@pytest.fixture
def archive(dictionary_rows, tmp_path) -> str:
    located_posts = [
        make_post(1, text, location="BC") for text in ("ndp good", "ndp", "ndp", None)
    ]
    return append_rows(
        tmp_path, posts=[*located_posts, make_post(2, "ndp good")], **dictionary_rows
    )


def test_published_form_decodes_to_archive_means(spark, rules, archive):
    [(_, content_type, body)] = collect_sorted_rows(
        streams.publish_topic_form(spark, archive)
    )
    assert content_type == "application/x-www-form-urlencoded"
    assert decode_bodies(spark, rules, "national", [body]) == [
        {("ALL", "Conservatives"): 0.0, ("ALL", "Liberals"): 0.0, ("ALL", "NDP"): 0.5}
    ]


def test_published_json_matches_batch_snapshot(spark, archive):
    [(_, content_type, body)] = collect_sorted_rows(
        streams.publish_region_json(spark, archive)
    )
    snapshot_rows = collect_sorted_rows(
        summaries.region_snapshot_nested(spark, archive), "region", "means_json"
    )
    assert content_type == "application/json"
    assert json.loads(body) == {
        region: json.loads(means_json) for region, means_json in snapshot_rows
    }
    assert float(json.loads(body)["BC"]["NDP"]) == 1 / 3
