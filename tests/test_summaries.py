"""Edge case tests for summaries, trends and dashboards, with hand-computed expected values."""

from __future__ import annotations

import json

from tests.support import timestamp_at, make_post, collect_sorted_rows
from topicpulse.plans import dashboards, feed, summaries


def test_snapshot_sorting_slicing_and_lookup(spark, with_rows):
    posts = [
        make_post(1, "ndp good", location="BC"),
        make_post(2, "ndp"),
        make_post(3, "trudeau bad", location="AB"),
    ]
    data_dir = with_rows(posts=[*posts, make_post(4, "scheer", location="BC")])
    sorted_snapshot = summaries.sorted_snapshot(spark, data_dir)
    assert sorted_snapshot.collect() == [
        ("Conservatives", 0.0),
        ("Liberals", -1.0),
        ("NDP", 0.5),
    ]
    assert sorted_snapshot._jdf.queryExecution().optimizedPlan().nodeName() == "Sort"
    assert collect_sorted_rows(summaries.region_slice(spark, data_dir, "BC")) == [
        ("Conservatives", "BC", 1, 0.0),
        ("Liberals", "BC", 0, 0.0),
        ("NDP", "BC", 1, 1.0),
    ]
    assert collect_sorted_rows(summaries.region_slice(spark, data_dir, "bc")) == []
    lookup_result = summaries.lookup_sentiment(
        spark, data_dir, ["NDP", "BC_NDP", "ON_NDP"]
    )
    assert collect_sorted_rows(lookup_result) == [("BC_NDP", 1.0), ("NDP", 0.5)]
    preview = summaries.snapshot_preview(spark, data_dir, rows=2)
    assert collect_sorted_rows(preview) == [
        ("AB_Liberals", 1, -1.0),
        ("BC_Conservatives", 2, 0.0),
    ]
    assert collect_sorted_rows(summaries.region_names(spark, data_dir))[:3] == [
        ("AB", "Alberta", -1, 1, -1.0),
        ("BC", "British Columbia", 1, 2, 0.5),
        ("MB", "Manitoba", 0, 0, 0.0),
    ]


def test_post_on_tick_boundary_counts_from_next_tick_and_rank_breaks_ties(
    spark, with_rows
):
    events = [(0, "ndp good"), (10, "scheer good"), (31, "scheer bad"), (32, "ndp bad")]
    events += [(41, "trudeau good"), (42, "trudeau bad")]
    data_dir = with_rows(
        posts=[make_post(1, text, second, location="BC") for second, text in events]
    )
    trend = summaries.region_trend(spark, data_dir).where(
        "region = 'BC' and topic = 'Conservatives'"
    )
    assert collect_sorted_rows(trend, "tick", "post_count", "sentiment") == [
        (timestamp_at(10), 0, 0.0),
        (timestamp_at(20), 1, 1.0),
        (timestamp_at(30), 1, 1.0),
        (timestamp_at(40), 2, 0.0),
        (timestamp_at(50), 2, 0.0),
    ]
    assert collect_sorted_rows(summaries.leader_changes(spark, data_dir)) == [
        ("BC", timestamp_at(10), 3, 2, "NDP"),
        ("BC", timestamp_at(20), 2, 1, "Conservatives"),
        ("BC", timestamp_at(40), 1, 3, None),
    ]


def test_dashboards_handle_tick_boundaries_ties_invalid_payloads_and_outage_threshold(
    spark, with_rows
):
    make_body = "liberal=0&conservative=0&ndp={}".format
    national = [
        (2, 0, make_body(2)),
        (1, 0, make_body(1)),
        (3, 5, make_body(3)),
        (4, 5, ""),
        (5, 7, make_body("nan")),
    ]
    national += [(6, 15.5, make_body(6))]
    regional = [
        (7, 10, '{"BC":{"NDP":"1"},"XX":{"NDP":"1"}}'),
        (8, 20, '{"AB":{"NDP":"-1"}}'),
    ]
    data_dir = with_rows(
        payloads=[
            (payload_id, 1, timestamp_at(second), "national", body)
            for payload_id, second, body in national
        ]
        + [
            (payload_id, 1, timestamp_at(second), "regional", body)
            for payload_id, second, body in regional
        ]
    )
    lines = dashboards.national_dashboard_job(spark, data_dir).where("topic = 'NDP'")
    assert collect_sorted_rows(lines, "tick", "tick_label", "sentiment") == [
        (timestamp_at(5), "0:0:5", 2.0),
        (timestamp_at(10), "0:0:10", 3.0),
        (timestamp_at(15), "0:0:15", 3.0),
        (timestamp_at(20), "0:0:20", 6.0),
    ]
    lines = dashboards.regional_dashboard_job(spark, data_dir)
    assert collect_sorted_rows(lines, "tick", "region", "payload_id") == [
        (timestamp_at(20), "BC", 7),
        (timestamp_at(30), "AB", 8),
    ]
    outages = dashboards.dashboard_outages(spark, data_dir)
    assert collect_sorted_rows(outages) == [
        (1, "national", timestamp_at(5), timestamp_at(15.5), 10.5, 1)
    ]


def test_each_funnel_stage_filters_out_one_message(spark, with_rows):
    message_fields = [
        ("fr", "ndp", "BC"),
        ("en", "hello", "BC"),
        ("en", "NDP's", "BC"),
        ("en", "ndp", "Mars"),
    ]
    message_fields += [("en", "ndp", "BC")]
    messages = [
        json.dumps({"lang": lang, "text": text, "user": {"location": location}})
        for lang, text, location in message_fields
    ]
    rows = [(0, timestamp_at(3599), value) for value in [None, *messages]] + [
        (0, timestamp_at(3600), "{")
    ]
    assert collect_sorted_rows(
        feed.feed_funnel(spark, with_rows(raw_messages=rows))
    ) == [
        (timestamp_at(), 6, 5, 4, 3, 2, 1),
        (timestamp_at(3600), 1, 0, 0, 0, 0, 0),
    ]
