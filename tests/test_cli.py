"""End-to-end CLI tests using file inputs and outputs. All messages are synthetic."""

from __future__ import annotations

import pytest

from tests.support import append_rows, timestamp_at, make_post, collect_sorted_rows
from topicpulse.cli import STREAM_JOBS, build_parser, main


def run_cli(command, *flags, **options):
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    main([command, *flags, *option_args])


def test_sentiment_job_consumes_relay_output(spark, dictionaries, tmp_path):
    feed_dir = tmp_path / "feed"
    lines_dir = tmp_path / "lines"
    sentiment_dir = tmp_path / "grid"
    feed_dir.mkdir()
    message = '{"lang":"fr","text":"NDP: okay!","user":{"location":"Gatineau, QC"}}'
    (feed_dir / "0.json").write_text(f'{message}\n{{"limit":1}}\n')
    common_flags = (
        "--once",
        f"--dictionaries={dictionaries}",
        "--corrected",
        "--languages=fr",
    )

    run_cli(
        "regional-relay",
        *common_flags,
        input=feed_dir,
        output=lines_dir,
        checkpoint=tmp_path / "a",
    )
    low_threshold_flags = *common_flags, "--upper=0.1"
    run_cli(
        "regional-sentiment",
        *low_threshold_flags,
        input=lines_dir,
        output=sentiment_dir,
        checkpoint=tmp_path / "b",
    )
    run_cli("quarantine", input=feed_dir, output=tmp_path / "rejected")

    sentiment_df = spark.read.parquet(str(sentiment_dir / "regional")).where(
        "post_count > 0"
    )
    assert collect_sorted_rows(sentiment_df, "region", "topic", "sentiment") == [
        ("QC", "NDP", 1.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "reason"
    ) == [("no_text",)]


def test_jobs_process_archived_data(spark, dictionary_rows, tmp_path, capfd):
    posts = [
        make_post(1, "ndp good", location="BC"),
        make_post(2, "ndp bad", 86_400, location="BC"),
    ]
    payloads = [(1, 1, timestamp_at(), "regional", '{"BC":{"NDP":"1"}}')]
    labels = [(1, 1, False), (2, -1, False)]
    append_rows(tmp_path / "in", **dictionary_rows)
    data_dir = append_rows(
        tmp_path / "in", posts=posts, payloads=payloads, post_labels=labels
    )
    archive_path = f"{data_dir}/posts.parquet"
    model_path = tmp_path / "model"

    def run_and_read_output(command, *flags, subdir="", **options):
        run_cli(command, *flags, output=tmp_path / command, **options)
        return spark.read.parquet(str(tmp_path / command / subdir))

    daily_df = run_and_read_output(
        "daily-totals",
        input=archive_path,
        dictionaries=data_dir,
        load_date="2024-05-14",
    )
    assert collect_sorted_rows(daily_df, "polarity_sum") == [(-1,)]

    maps_df = run_and_read_output(
        "leader-maps", input=f"{data_dir}/payloads.parquet", dictionaries=data_dir
    )
    assert collect_sorted_rows(
        maps_df.where("leader_code <> 3"), "region", "leader"
    ) == [("BC", "NDP")]

    backfill_options = {
        "archive": archive_path,
        "cutover": "2024-05-14T00:00Z",
        "checkpoint": tmp_path / "c",
    }
    totals_df = run_and_read_output(
        "backfilled-totals",
        "--once",
        subdir="totals",
        input=archive_path,
        dictionaries=data_dir,
        **backfill_options,
    )
    assert collect_sorted_rows(totals_df, "backfill_count", "post_count") == [(1, 2)]

    run_cli("train-polarity", data=data_dir, model=model_path)
    assert collect_sorted_rows(
        run_and_read_output("predict-polarity", data=data_dir, model=model_path)
    ) == [(1, 1), (2, -1)]

    run_cli("query", "region_leader", data=data_dir)
    assert "British Columbia" in capfd.readouterr().out


def test_deployment_bootstraps_from_preset_and_lexicon_file(spark, tmp_path):
    preset_dir = tmp_path / "preset"
    revision_path = tmp_path / "revision.tsv"
    lexicon_dir = tmp_path / "store"
    revision_path.write_text("token\tmean\r\nrad\t-1\r\nrad\t2.5\t0.4\r\n")
    run_cli("write-preset", output=preset_dir)
    run_cli(
        "revise-lexicon",
        input=revision_path,
        output=lexicon_dir,
        dictionaries=preset_dir,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(lexicon_dir / "refused")), "line_no"
    ) == [(1,)]

    archive_path = f"{append_rows(tmp_path, posts=[make_post(1, 'Scheer is not very rad')])}/posts.parquet"
    rule_options = {"dictionaries": preset_dir, "lexicon": lexicon_dir}
    run_cli(
        "daily-totals",
        input=archive_path,
        output=tmp_path / "daily",
        load_date="2024-05-13",
        **rule_options,
    )
    daily_df = spark.read.parquet(str(tmp_path / "daily"))
    assert collect_sorted_rows(daily_df, "topic", "sentiment") == [
        ("Conservatives", -1.0)
    ]


def test_missing_lexicon_fails_instead_of_scoring_neutral(
    spark, dictionaries, tmp_path
):
    paths = {name: tmp_path for name in ("input", "output", "checkpoint", "lexicon")}
    with pytest.raises(SystemExit, match="no revised lexicon"):
        run_cli("national-sentiment", "--once", dictionaries=dictionaries, **paths)


def test_backlog_is_processed_in_multiple_batches(spark, dictionaries, tmp_path):
    for post_id in range(3):
        append_rows(tmp_path, posts=[make_post(post_id, "ndp good")])
    paths = dict(
        input=tmp_path / "posts.parquet", output=tmp_path, checkpoint=tmp_path / "c"
    )
    run_cli(
        "topic-totals", "--once", max_batch_size=1, dictionaries=dictionaries, **paths
    )
    history_df = spark.read.parquet(str(tmp_path / "totals"))
    assert collect_sorted_rows(history_df, "batch_id", "post_count") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


@pytest.mark.parametrize("command", STREAM_JOBS)
def test_streaming_jobs_default_to_two_second_trigger_interval(command):
    required_args = [
        f"--{name}=x" for name in ("input", "output", "checkpoint", "dictionaries")
    ]
    if command == "backfilled-totals":
        required_args += ["--archive=x", "--cutover=2024-05-15T00:00Z"]
    options = build_parser().parse_args([command, *required_args])
    assert (options.interval, options.once) == ("2 seconds", False)


def test_queries_accept_region_keys_and_fields_options(spark, with_rows, tmp_path):
    data_dir = with_rows(
        posts=[make_post(1, "ndp good", location="BC"), make_post(2, "ndp")]
    )

    def run_query(name, *flags):
        run_cli("query", name, *flags, data=data_dir, output=tmp_path / name)
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))

    assert run_query("region_slice", "--region=BC")[-1] == ("NDP", "BC", 1, 1.0)
    assert run_query("lookup_sentiment", "--keys", "NDP", "BC_NDP") == [
        ("BC_NDP", 1.0),
        ("NDP", 0.5),
    ]
    assert run_query("topic_snapshot_wide", "--fields", "NDP=ndp") == [(0.5, "ndp=0.5")]
    with pytest.raises(SystemExit, match="takes no --region"):
        run_query("topic_sentiment", "--region=BC")


def test_chart_lines_reads_live_output_for_one_region(spark, with_rows, tmp_path):
    data_dir = with_rows(
        payloads=[
            (1, 1, timestamp_at(), "regional", '{"BC":{"NDP":"1"},"ON":{"NDP":"0"}}')
        ]
    )
    live_dir = tmp_path / "live"
    lines_dir = tmp_path / "lines"
    payloads_path = f"{data_dir}/payloads.parquet"
    run_cli(
        "live-dashboards",
        "--once",
        input=payloads_path,
        output=live_dir,
        checkpoint=live_dir / "c",
        dictionaries=data_dir,
    )
    run_cli(
        "chart-lines",
        input=live_dir,
        region="BC",
        output=lines_dir,
        dictionaries=data_dir,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(lines_dir)), "tick_label", "sentiment"
    ) == [("0:0:10", 1.0)]
