"""Tests for the streaming jobs across micro-batches, restarts, replays and sink failures.

All posts and messages are synthetic.
"""

from __future__ import annotations

import json
import os
import time
from pathlib import Path
from urllib.parse import parse_qsl

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_post,
    collect_sorted_rows,
    run_sql,
)
from topicpulse import Rules, Tables
from topicpulse.models.external import ExternalScorer
from topicpulse.operators import frames, lookup
from topicpulse.plans import streams, streams_sql
from topicpulse.sources.locations import stream_lines, stream_table
from topicpulse.storage.scored_posts import ScoredPostTable
from topicpulse.storage.versions import VersionedTable
from topicpulse.streaming import charts, feed, monitors, relays, sentiment, totals
from topicpulse.streaming.job import RunConfig, StreamJob
from topicpulse.streaming.transports import TableTransport


@pytest.fixture
def run(tmp_path) -> RunConfig:
    return RunConfig(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table and returns its streaming DataFrame."""

    def append_and_stream(*rows, table="posts"):
        return Tables(spark, append_rows(tmp_path / "input", **{table: rows})).stream(
            table
        )

    return append_and_stream


@pytest.fixture
def deliver_lines(spark, tmp_path):
    """Provide a function that adds a text file to a directory and returns its streaming DataFrame."""
    input_dir = tmp_path / "lines"
    input_dir.mkdir()

    def append_and_stream(*lines):
        staging_file = tmp_path / "draft.txt"
        staging_file.write_text("".join(f"{line}\n" for line in lines))
        staging_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.txt")
        return stream_lines(spark, str(input_dir))

    return append_and_stream


@pytest.fixture
def lose_commit(tmp_path):
    """Provide a function that simulates a crash between a batch's write and its checkpoint commit."""

    def delete_commit(batch_id):
        for commit_file in (tmp_path / "checkpoint" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()

    return delete_commit


def test_relay_writes_lines_exactly_once(rules, run, deliver_lines, lose_commit):
    # Synthetic test data, including the truncated message.
    message = '{"lang":"en","text":"Go\\nNDP %s!","user":{"location":"Regina, Sask"}}'
    messages = deliver_lines(message % "a", '{"text":', message % "a")
    relays.RegionalRelay(rules, run).catch_up(messages)
    lose_commit(0)
    lines = relays.RegionalRelay(rules, run).catch_up(deliver_lines(message % "b"))
    assert collect_sorted_rows(lines) == [
        ("Go NDP a [SASK]",),
        ("Go NDP a [SASK]",),
        ("Go NDP b [SASK]",),
    ]


def test_national_job_publishes_each_batch_and_resumes(
    spark, rules, run, deliver_lines, capfd
):
    sent = []
    sinks = sentiment.SnapshotSinks(sent.append)
    job = sentiment.NationalLinesJob(rules, run, sinks)
    assert (
        collect_sorted_rows(job.catch_up(deliver_lines("no topic here"))) == sent == []
    )

    query = job.start(deliver_lines("Trudeau good", "Trudeau", "NDP bad"))
    query.processAllAvailable()
    query.stop()
    stream = deliver_lines("Trudeau bad", "Trudeau bad", "Scheer good", "NDP good")
    sentiment.NationalLinesJob(rules, run, sinks).catch_up(stream)

    assert [(payload.batch_id, dict(parse_qsl(payload.body))) for payload in sent] == [
        (1, {"liberal": "0.5", "conservative": "0.0", "ndp": "-1.0"}),
        (2, {"liberal": "-0.25", "conservative": "1.0", "ndp": "0.0"}),
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT sentiment FROM topics WHERE topic = 'Liberals'")
    ) == [(-0.25,)]
    stdout = capfd.readouterr().out
    assert (
        stdout.rindex("Conservatives")
        < stdout.rindex("Liberals")
        < stdout.rindex("NDP")
    )


def test_regional_job_excludes_unknown_tags_from_grid(spark, rules, run, deliver_lines):
    sent = []
    job = sentiment.RegionalLinesJob(
        rules, run, sentiment.SnapshotSinks(sent.append, show=False)
    )
    assert (
        collect_sorted_rows(job.catch_up(deliver_lines("NDP good", "no topic [ON]")))
        == sent
        == []
    )

    unknown_tags_grid = job.catch_up(
        deliver_lines("[VIDEO NDP good [ON]", "NDP good [on]")
    )
    assert collect_sorted_rows(unknown_tags_grid, "post_count") == [(0,)] * 30

    grid = job.catch_up(deliver_lines("NDP good [ON]", "NDP [ON]"))
    assert collect_sorted_rows(grid.where("region = 'ON'"), "leader") == [("NDP",)] * 3
    assert collect_sorted_rows(spark.table("topics")) == [("ON_NDP", 0.5)]
    document = json.loads(sent[-1].body)
    assert document["ON"] == {"Conservatives": "0.0", "Liberals": "0.0", "NDP": "0.5"}


def test_restart_without_new_data_registers_view_without_publishing(
    spark, rules, run, deliver
):
    stream = deliver(make_post(1, "ndp good"))
    sent = []
    sentiment.NationalPostsJob(rules, run).catch_up(stream)
    sinks = sentiment.SnapshotSinks(sent.append, view="resumed")
    sentiment.NationalPostsJob(rules, run, sinks).catch_up(stream)
    assert (collect_sorted_rows(spark.table("resumed")), sent) == ([("NDP", 1.0)], [])


def test_corrected_rules_use_trailing_tag(corrected_rules, run, deliver_lines):
    job = sentiment.RegionalLinesJob(
        corrected_rules, run, sentiment.SnapshotSinks(show=False)
    )
    grid = job.catch_up(deliver_lines("[VIDEO NDP good [ON]"))
    assert collect_sorted_rows(grid.where("post_count > 0"), "region", "topic") == [
        ("ON", "NDP")
    ]


def unreachable(payload):
    raise ConnectionError("the dashboard is down")


def test_failed_sink_write_stops_job_and_is_retried_on_restart(rules, run, deliver):
    stream = deliver(make_post(1, "ndp good"))
    sent = []
    with pytest.raises(StreamingQueryException, match="the dashboard is down"):
        sentiment.NationalPostsJob(
            rules, run, sentiment.SnapshotSinks(unreachable)
        ).catch_up(stream)
    restarted_job = sentiment.NationalPostsJob(
        rules, run, sentiment.SnapshotSinks(sent.append)
    )
    result = restarted_job.catch_up(stream)
    assert [payload.batch_id for payload in sent] == [0]
    assert collect_sorted_rows(result, "post_count") == [(0,), (0,), (1,)]


def test_keep_going_logs_sink_failure_and_continues(rules, run, deliver, caplog):
    keep_going_config = RunConfig(run.output, run.checkpoint, keep_going=True)
    job = sentiment.NationalPostsJob(
        rules, keep_going_config, sentiment.SnapshotSinks(unreachable)
    )
    assert job.catch_up(deliver(make_post(1, "ndp good"))).count() == 3
    assert "the dashboard is down" in caplog.text


def test_replayed_batch_overwrites_its_snapshot(rules, run, deliver, lose_commit):
    job = totals.TopicTotalsJob(rules, run)
    job.catch_up(deliver(make_post(1, "ndp good")))
    stream = deliver(make_post(2, "scheer bad"))
    job.catch_up(stream)
    lose_commit(1)
    job.catch_up(stream)
    assert collect_sorted_rows(
        job.snapshots.history(), "batch_id", "topic", "post_count"
    ) == [
        (0, "NDP", 1),
        (1, "Conservatives", 1),
        (1, "NDP", 1),
    ]
    with pytest.raises(FileExistsError, match="another checkpoint"):
        totals.TopicTotalsJob(
            rules, RunConfig(run.output, f"{run.checkpoint}-new")
        ).catch_up(stream)


def test_task_retries_do_not_double_count(rules, run, deliver):
    def fail_on_first_attempt(text):
        if text == "ndp last" and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return 1.0

    flaky_rules = Rules(
        rules.tables, scorer=ExternalScorer(lambda: fail_on_first_attempt)
    )
    stream = deliver(*[make_post(1, "ndp")] * 25_000, make_post(2, "ndp last"))
    result = totals.TopicTotalsJob(flaky_rules, run).catch_up(stream)
    assert collect_sorted_rows(result) == [("NDP", 25_001, 25_001, 1.0)]


def test_combined_job_resumes_national_and_regional_totals(rules, run, deliver):
    sentiment.CombinedSentimentJob(rules, run).catch_up(
        deliver(make_post(1, "ndp good"))
    )
    result = sentiment.CombinedSentimentJob(rules, run).catch_up(
        deliver(make_post(2, "ndp", location="BC"))
    )
    assert result.count() == 33
    assert collect_sorted_rows(result.where("post_count > 0")) == [
        ("ALL", "NDP", 1, 2, 0.5),
        ("BC", "NDP", 0, 1, 0.0),
    ]


def test_deduplicates_across_restarts_and_replays(rules, run, deliver, lose_commit):
    job = totals.DeduplicatedTotalsJob(rules, run)
    post = make_post(1, "ndp good")
    job.catch_up(deliver(post, post))
    stream = deliver(
        {**post, "received_at": timestamp_at(days=400), "location": "BC"},
        make_post(2, "ndp good"),
    )
    assert collect_sorted_rows(job.catch_up(stream)) == [("NDP", 2, 2, 1.0)]
    lose_commit(1)
    assert collect_sorted_rows(job.catch_up(deliver(post, make_post(1, "ndp")))) == [
        ("NDP", 2, 3, 2 / 3)
    ]


def test_late_post_updates_its_sliding_windows(rules, run, deliver):
    job = totals.SlidingWindowTotalsJob(rules, run)
    job.catch_up(
        deliver(make_post(1, "ndp good", 900), make_post(2, "ndp", 10_000_000))
    )
    windows = collect_sorted_rows(
        job.catch_up(deliver(make_post(3, "ndp", 899))), "window_start", "post_count"
    )
    assert windows[:5] == [
        (timestamp_at(-2700), 1),
        (timestamp_at(-1800), 2),
        (timestamp_at(-900), 2),
        (timestamp_at(), 2),
        (timestamp_at(900), 1),
    ]


def test_backfill_is_counted_once_across_restarts(spark, rules, run, deliver, tmp_path):
    stream = deliver(make_post(1, "ndp good", 99, location="BC"))
    archive = Tables(spark, str(tmp_path / "input")).posts
    job = totals.BackfilledTotalsJob(rules, run, timestamp_at(100))
    with pytest.raises(RuntimeError, match="backfill"):
        job.catch_up(stream)
    job.backfill(archive)
    assert collect_sorted_rows(job.catch_up(stream)) == [("BC", "NDP", 1, 1, 1, 1.0)]

    restarted_job = totals.BackfilledTotalsJob(rules, run, timestamp_at(100))
    restarted_job.backfill(archive)
    late_stream = deliver(
        make_post(2, "ndp", 0, received_at=timestamp_at(100), location="BC")
    )
    assert collect_sorted_rows(restarted_job.catch_up(late_stream)) == [
        ("BC", "NDP", 1, 1, 2, 0.5)
    ]
    with pytest.raises(ValueError, match="another cutover"):
        totals.BackfilledTotalsJob(rules, run, timestamp_at(200)).backfill(archive)


def test_late_post_merges_two_bursts(rules, run, deliver):
    def deliver_posts_at(*seconds):
        return deliver(
            *(make_post(1, "ndp good", second, author_id=7) for second in seconds)
        )

    job = monitors.AuthorBurstsJob(rules, run)
    assert collect_sorted_rows(job.catch_up(deliver_posts_at(0, 0, 100, 700, 800))) == [
        (7, "NDP", timestamp_at(), timestamp_at(100), 3, 3)
    ]
    assert collect_sorted_rows(job.catch_up(deliver_posts_at(400))) == [
        (7, "NDP", timestamp_at(), timestamp_at(800), 6, 6)
    ]


def test_late_posts_can_retract_trending_hashtag(rules, run, deliver):
    job = monitors.TrendingHashtagsJob(rules, run)
    trending = job.catch_up(deliver(make_post(1, "#ndp #rent #Rent", 3600)))
    assert collect_sorted_rows(trending) == [(timestamp_at(hours=1), "#rent", 1, 1, 0)]
    assert collect_sorted_rows(
        job.catch_up(deliver(make_post(2, "ndp #rent", 3599)))
    ) == [(timestamp_at(), "#rent", 1, 1, 0)]


def test_only_newer_valid_payload_replaces_snapshot(rules, run, deliver):
    def process_payloads(*payloads):
        rows = [
            (payload_id, 1, timestamp_at(second), "regional", body)
            for payload_id, second, body in payloads
        ]
        job = charts.LatestSnapshotsJob(rules, run)
        return collect_sorted_rows(
            job.catch_up(deliver(*rows, table="payloads")), "payload_id", "region"
        )

    assert process_payloads((5, 10, '{"ON":{"NDP":"1"},"AB":{"NDP":"1"}}')) == [
        (5, "AB"),
        (5, "ON"),
    ]
    assert process_payloads((6, 9, '{"BC":{"NDP":"1"}}'), (7, 20, "{")) == [
        (5, "AB"),
        (5, "ON"),
    ]
    assert process_payloads((8, 10, '{"ON":{"NDP":"0"}}')) == [(8, "ON")]


def test_scored_posts_are_appended_exactly_once(rules, run, deliver, lose_commit):
    job = relays.PostScoringJob(rules, run)
    job.catch_up(deliver(make_post(1, "ndp good"), make_post(1, "ndp good")))
    lose_commit(0)
    scored = job.catch_up(deliver(make_post(2, "ndp bad", -1)))
    assert collect_sorted_rows(scored, "post_id", "post_date") == [
        (1, timestamp_at().date())
    ] * 2 + [(2, timestamp_at(-1).date())]


def make_message(text, post_id=None, location=None):
    return json.dumps(
        {"id": post_id, "lang": "en", "text": text, "user": {"location": location}}
    )


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


@pytest.mark.parametrize("source", ["text", "parquet"])
def test_file_with_month_old_mtime_is_processed_after_restart(
    rules, run, deliver, deliver_lines, tmp_path, source
):
    def deliver_text(text):
        return deliver_lines(text) if source == "text" else deliver(make_post(1, text))

    job_class = (
        sentiment.NationalLinesJob if source == "text" else sentiment.NationalPostsJob
    )
    job_class(rules, run).catch_up(deliver_text("ndp good"))
    stream = deliver_text("ndp")
    [late_file] = [
        *tmp_path.glob("lines/1.txt"),
        *tmp_path.glob("input/*/part-1.parquet"),
    ]
    os.utime(late_file, (time.time() - 30 * 86_400,) * 2)
    assert collect_sorted_rows(
        job_class(rules, run).catch_up(stream), "post_count"
    ) == [(0,), (0,), (2,)]


def test_totals_history_is_kept_unless_retention_is_configured(
    rules, run, deliver, monkeypatch
):
    monkeypatch.setattr(StreamJob, "default_keep", 2)
    retention_config = RunConfig(
        f"{run.output}-trimmed", f"{run.checkpoint}-trimmed", keep=2
    )
    jobs = totals.TopicTotalsJob(rules, run), totals.TopicTotalsJob(
        rules, retention_config
    )
    for post_id in range(3):
        stream = deliver(make_post(post_id, "ndp"))
        for job in jobs:
            job.catch_up(stream)
    assert [job.snapshots.versions() for job in jobs] == [[0, 1, 2], [1, 2]]


def test_stream_supports_broadcast_and_shuffle_lookup_joins(
    spark, rules, run, deliver, lose_commit, monkeypatch
):
    first_batch = [
        make_post(1, "NDP is not very good but great", location="Calgary, AB")
    ] * 2
    second_batch = [
        make_post(2, "scheer bad bad", location="BC"),
        make_post(3, None),
        make_post(4, "ndp x", location=""),
    ]
    expected = rules.with_region(
        rules.score(make_df(spark, "posts", first_batch + second_batch))
    )
    monkeypatch.setattr(lookup, "INLINE_LIMIT", 3)
    # With this limit, the lexicon is broadcast while the keywords and aliases are shuffled.
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", 18)
    job = sentiment.CombinedSentimentJob(Rules(rules.tables), run)
    job.catch_up(deliver(*first_batch))
    lose_commit(0)
    stream = deliver(*second_batch)
    assert collect_sorted_rows(
        job.catch_up(stream).where("post_count > 0").drop("sentiment")
    ) == [
        ("AB", "NDP", 2, 2),
        ("ALL", "Conservatives", -1, 1),
        ("ALL", "NDP", 2, 3),
        ("BC", "Conservatives", -1, 1),
    ]
    scoring_job = relays.PostScoringJob(
        job.rules, RunConfig(f"{run.output}-posts", f"{run.checkpoint}-posts")
    )
    columns = "post_id", "topic", "region", "compound"
    assert collect_sorted_rows(
        scoring_job.catch_up(stream), *columns
    ) == collect_sorted_rows(expected, *columns)


@pytest.mark.parametrize(
    "kind",
    [
        totals.SlidingWindowTotalsJob,
        monitors.AuthorBurstsJob,
        monitors.TrendingHashtagsJob,
    ],
)
def test_small_batch_writes_only_its_own_aggregates(spark, rules, run, deliver, kind):
    def deliver_posts_on(*days):
        return deliver(
            *(
                make_post(1, "ndp #rent", (day + 0.5) * 86_400, author_id=1)
                for day in days
            )
        )

    kind(rules, run).catch_up(deliver_posts_on(0, 1, 2, 2.25))
    mtimes_before = get_parquet_mtimes(run.output)
    kind(rules, run).catch_up(deliver_posts_on(2))
    mtimes_after = get_parquet_mtimes(run.output)
    new_files = mtimes_after.keys() - mtimes_before.keys()
    assert mtimes_before.items() <= mtimes_after.items()
    assert {path.parent.name for path in new_files} == {"date=2024-05-15"}
    assert set(
        collect_sorted_rows(spark.read.parquet(*map(str, new_files)), "post_count")
    ) == {(2,)}


def test_sentiment_queries_print_means_sorted_by_key(spark, with_rows, capfd):
    lines = ["ndp good [ON]", "scheer bad [ON]", "trudeau [AB]"]
    rows = [
        (0, timestamp_at(), channel, line)
        for line in lines
        for channel in ("national", "regional")
    ]
    data_dir = with_rows(post_lines=rows)
    for query, keys in [
        (streams.national_sentiment_job, ["Conservatives", "Liberals", "NDP"]),
        (streams.regional_sentiment_job, ["AB_Liberals", "ON_Conservatives", "ON_NDP"]),
    ]:
        query(spark, data_dir)
        printed_rows = [
            line.split("|")
            for line in capfd.readouterr().out.splitlines()
            if "|" in line
        ]
        assert [cells[1].strip() for cells in printed_rows] == ["topic", *keys]


def test_published_and_republished_snapshots_update_charts(
    spark, rules, run, deliver_lines
):
    log_path = f"{run.output}-payloads"
    sinks = sentiment.SnapshotSinks(
        TableTransport(spark, log_path, 7, "national"), show=False
    )
    sentiment.NationalFeedJob(rules, run, sinks).catch_up(
        deliver_lines(make_message("NDP good"))
    )
    restarted_job = sentiment.NationalFeedJob(rules, run, sinks)
    restarted_job.republish(idle_seconds=3600)
    restarted_job.republish()
    [_, (latest_id,)] = collect_sorted_rows(spark.read.parquet(log_path), "payload_id")

    dashboard_job = charts.LiveDashboardsJob(
        rules, RunConfig(f"{log_path}-charts", f"{log_path}-checkpoint")
    )
    lines = dashboard_job.catch_up(stream_table(spark, "payloads", log_path)).where(
        "topic = 'NDP'"
    )
    assert set(collect_sorted_rows(lines, "dashboard_id", "sentiment")) == {(7, 1.0)}
    assert (
        collect_sorted_rows(dashboard_job.charts.newest.cells(), "payload_id")
        == [(latest_id,)] * 3
    )


def test_live_charts_forward_fill_gaps_and_handle_late_payloads(
    rules, run, deliver, lose_commit, tmp_path
):
    def process_payloads(*payloads):
        rows = [
            (payload_id, 1, timestamp_at(second), "regional", body)
            for payload_id, second, body in payloads
        ]
        lines = charts.LiveDashboardsJob(rules, run).catch_up(
            deliver(*rows, table="payloads")
        )
        return lines.where(lines.tick <= timestamp_at(50)), lines

    process_payloads((1, 10, '{"ON":{"NDP":"1"},"AB":{"NDP":"-1"}}'))
    process_payloads((2, 7200, '{"ON":{"Liberals":"1"}}'), (3, 9000, "{"))
    lose_commit(1)
    process_payloads((4, 40, '{"ON":{"NDP":"0.5","Conservatives":"0.5"}}'))
    mtimes_before = get_parquet_mtimes(f"{run.output}/charts/points")
    early_lines, lines = process_payloads(
        (5, 25, '{"BC":{"NDP":"1"}}'), (6, -15, '{"ON":{"NDP":"0"}}')
    )
    assert collect_sorted_rows(
        early_lines, "tick", "payload_id", "region", "leader_code"
    ) == [
        *[(timestamp_at(second), 6, "ON", 3) for second in (-10, 0, 10)],
        *[(timestamp_at(20), 1, "AB", 3), (timestamp_at(20), 1, "ON", 2)],
        *[(timestamp_at(second), 5, "BC", 2) for second in (30, 40)],
        *[(timestamp_at(50), 4, "ON", 1)] * 2,
    ]
    assert lines.count() == 7 + 2 * 716 + 1
    rewritten_files = (
        get_parquet_mtimes(f"{run.output}/charts/points").keys() - mtimes_before.keys()
    )
    assert len({path.parents[1] for path in rewritten_files}) == 2


def test_feed_updates_charts_regardless_of_batch_boundaries(
    rules, run, deliver, lose_commit, dictionary_rows, tmp_path
):
    def process_messages(*messages):
        rows = [(0, timestamp_at(second), value) for second, value in messages]
        job = feed.FeedToDashboardsJob(rules, run)
        job.catch_up(deliver(*rows, table="raw_messages"))
        return job

    assert process_messages((-9, "{")).result().count() == 0
    process_messages(
        (0, make_message("NDP good")), (4.5, make_message("NDP bad", location="BC"))
    )
    process_messages(
        (5, make_message("NDP", location="BC")), (6, make_message("Scheer good"))
    )
    lose_commit(2)
    job = process_messages((20, '{"limit":1}'))

    assert collect_sorted_rows(job.log.read(), "channel", "received_at") == [
        *[("national", timestamp_at(second)) for second in range(2, 24, 2)],
        *[("regional", timestamp_at(second)) for second in range(6, 24, 2)],
    ]
    lines = job.result().where("topic = 'NDP' and region = 'BC'")
    assert collect_sorted_rows(lines, "tick", "published_at", "sentiment") == [
        (timestamp_at(10), timestamp_at(8), -0.5),
        (timestamp_at(20), timestamp_at(18), -0.5),
        (timestamp_at(30), timestamp_at(22), -0.5),
    ]
    assert set(collect_sorted_rows(job.charts.newest.cells(), "received_at")) == {
        (timestamp_at(22),)
    }
    data_dir = append_rows(tmp_path / "input", **dictionary_rows)
    assert_same_rows(job.result(), run_sql(streams_sql.PUBLISHED_LINES_SQL, data_dir))


def test_delete_notice_retracts_earlier_and_later_deliveries(
    rules, run, deliver_lines, lose_commit
):
    def process_messages(*messages):
        job = feed.PostRetractionJob(rules, run, part_seconds=1)
        result = job.catch_up(deliver_lines(*messages))
        return collect_sorted_rows(result.where("topic = 'NDP'")), collect_sorted_rows(
            job.posts(), "post_id"
        )

    def make_delete_notice(post_id, **extra_fields):
        return json.dumps({"delete": {"id": post_id}, **extra_fields})

    assert process_messages(make_delete_notice(2), "{") == ([("NDP", 0, 0, 0, 0.0)], [])
    process_messages(
        make_message("NDP good", 1),
        make_message("NDP good", 1),
        make_message("NDP bad"),
        make_message("NDP", 3),
    )
    process_messages(
        make_delete_notice(1),
        make_delete_notice(1),
        make_delete_notice("3"),
        make_delete_notice(None),
        make_delete_notice(3, text=""),
    )
    lose_commit(2)
    late_messages = make_message("NDP good", 2), make_message("NDP good", 1)
    assert process_messages(*late_messages) == (
        [("NDP", 4, -1, 2, -0.5)],
        [(None,), (3,)],
    )


def test_compaction_preserves_rows_and_allows_stream_to_resume(
    spark, rules, run, deliver, monkeypatch
):
    job = relays.PostScoringJob(rules, run)
    table = ScoredPostTable(spark, run.output)
    job.catch_up(
        deliver(make_post(1, "ndp good"), make_post(2, "ndp", -1, location="BC"))
    )
    rows = collect_sorted_rows(job.catch_up(deliver(make_post(1, "ndp good"))))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "write", lambda *args: unreachable(None))
        table.compact()
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.files(), "file_count"),
    ) == (rows, [(1,), (2,)])

    table.compact()
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.files(), "file_count"),
    ) == (rows, [(1,), (1,)])
    assert {Path(path).parent.name for path in table.obsolete_files()} == {
        "post_date=2024-05-13"
    }
    mtimes_before = get_parquet_mtimes(run.output)
    table.compact()
    assert get_parquet_mtimes(run.output) == mtimes_before

    rows = collect_sorted_rows(job.catch_up(deliver(make_post(3, "ndp bad"))))
    table.compact()
    assert len(rows) == 4
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.files(), "file_count"),
    ) == (rows, [(1,), (1,)])
