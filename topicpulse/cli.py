"""Command-line interface with one subcommand per job, each taking input and output locations."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicpulse.batch import exports
from topicpulse.batch.daily_totals import DailyTotals
from topicpulse.batch.lexicon_store import LexiconStore
from topicpulse.functions.valence import Thresholds
from topicpulse.models import polarity
from topicpulse.models.bayes import NaiveBayes
from topicpulse.models.external import ExternalScorer, load_vader
from topicpulse.operators.deliveries import deduplicate_text_posts
from topicpulse.plans.catalog import all_queries
from topicpulse.plans.summaries import DEFAULT_REGION
from topicpulse.rules import DEFAULT_LANGUAGES, Rules
from topicpulse.session import build_session
from topicpulse.sources import locations
from topicpulse.sources.presets import canada_2019
from topicpulse.sources.tables import Tables
from topicpulse.storage import workspace
from topicpulse.storage.scored_posts import DEFAULT_TARGET_BYTES, ScoredPostTable
from topicpulse.streaming import charts, feed, monitors, relays, sentiment, totals
from topicpulse.streaming.job import RunConfig, StreamJob
from topicpulse.streaming.transports import (
    HttpTransport,
    TableTransport,
    Transport,
    log_payload,
)

Options = argparse.Namespace
Parser = argparse.ArgumentParser

# Command name -> (job class, table that defines the input schema). None means text input.
STREAM_JOBS: dict[str, tuple[type[StreamJob], str | None]] = {
    "national-relay": (relays.NationalRelay, None),
    "regional-relay": (relays.RegionalRelay, None),
    "national-sentiment": (sentiment.NationalLinesJob, None),
    "regional-sentiment": (sentiment.RegionalLinesJob, None),
    "national-end-to-end": (sentiment.NationalFeedJob, None),
    "regional-end-to-end": (sentiment.RegionalFeedJob, None),
    "both-variants": (sentiment.CombinedSentimentJob, "posts"),
    "score-posts": (relays.PostScoringJob, "posts"),
    "topic-totals": (totals.TopicTotalsJob, "posts"),
    "sliding-totals": (totals.SlidingWindowTotalsJob, "posts"),
    "distinct-totals": (totals.DeduplicatedTotalsJob, "posts"),
    "backfilled-totals": (totals.BackfilledTotalsJob, "posts"),
    "author-bursts": (monitors.AuthorBurstsJob, "posts"),
    "trending-hashtags": (monitors.TrendingHashtagsJob, "posts"),
    "latest-snapshots": (charts.LatestSnapshotsJob, "payloads"),
    "live-dashboards": (charts.LiveDashboardsJob, "payloads"),
    "feed-to-dashboards": (feed.FeedToDashboardsJob, "raw_messages"),
    "honour-deletions": (feed.PostRetractionJob, None),
}

DASHBOARD_JOBS = {
    "national-charts": exports.national_charts,
    "regional-charts": exports.regional_charts,
    "leader-maps": exports.leader_maps,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("topicpulse").setLevel(logging.INFO)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except AnalysisException as error:
        raise SystemExit(f"topicpulse: {error.getMessage()}") from error
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"topicpulse: {error}") from error


def build_parser() -> Parser:
    """Build the argument parser. Each subcommand sets `action` to its handler."""
    parser = Parser(prog="topicpulse", description="Measure opinion in posts.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, doc_source: object, *path_options: str
    ) -> Parser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(doc_source),
            description=_get_docstring_summary(doc_source),
        )
        subparser.set_defaults(action=action)
        for path_option in path_options:
            subparser.add_argument(
                f"--{path_option}", required=True, metavar="LOCATION"
            )
        return subparser

    common_paths = "input", "output", "dictionaries"
    for name, (job_class, table) in STREAM_JOBS.items():
        subparser = add_command(
            name,
            partial(_run_stream_job, job_class, table),
            job_class,
            *common_paths,
            "checkpoint",
        )
        _add_stream_options(subparser, job_class, "parquet" if table else "text")
        _add_rule_options(subparser)
    for name, export in DASHBOARD_JOBS.items():
        add_command(name, partial(_export_dashboards, export), export, *common_paths)

    subparser = add_command(
        "chart-lines", _run_chart_lines, _run_chart_lines, "input", "dictionaries"
    )
    subparser.add_argument(
        "--region", default=DEFAULT_REGION, help="ALL is national (%(default)s)"
    )
    subparser.add_argument(
        "--output", metavar="LOCATION", help="write Parquet instead of printing"
    )

    subparser = add_command("compact-posts", _compact_posts, _compact_posts, "table")
    subparser.add_argument(
        "--target-bytes", type=int, default=DEFAULT_TARGET_BYTES, help="per file"
    )

    subparser = add_command(
        "quarantine", _run_quarantine, _run_quarantine, "input", "output"
    )
    subparser.add_argument(
        "--format", default="text", help="Spark format of the input (%(default)s)"
    )

    subparser = add_command(
        "daily-totals", _merge_daily_totals, _merge_daily_totals, *common_paths
    )
    subparser.add_argument(
        "--load-date", required=True, type=date.fromisoformat, help="in UTC"
    )
    _add_rule_options(subparser)

    add_command("revise-lexicon", _revise_lexicon, _revise_lexicon, *common_paths)
    add_command("train-polarity", _train_polarity, _train_polarity, "data", "model")
    add_command(
        "predict-polarity",
        _predict_polarity,
        _predict_polarity,
        "data",
        "model",
        "output",
    )
    add_command("write-preset", _write_preset, _write_preset, "output")

    queries = all_queries()
    subparser = add_command("query", _run_query, _run_query, "data")
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(query)}"
        for name, query in queries.items()
    )
    subparser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    subparser.add_argument(
        "--output", metavar="LOCATION", help="write Parquet instead of printing"
    )
    subparser.add_argument("--region", help="for region_slice")
    subparser.add_argument(
        "--keys", nargs="+", metavar="KEY", help="for lookup_sentiment"
    )
    subparser.add_argument(
        "--fields",
        nargs="+",
        type=_parse_topic_field,
        metavar="TOPIC=FIELD",
        help="for topic_snapshot_wide",
    )
    return parser


def _parse_topic_field(spelled: str) -> tuple[str, str]:
    topic, field = spelled.rsplit("=", 1)
    return topic, field


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _add_stream_options(
    parser: Parser, job_class: type[StreamJob], default_format: str
) -> None:
    add = parser.add_argument
    add(
        "--format",
        default=default_format,
        help="Spark format of the input (%(default)s)",
    )
    add(
        "--max-batch-size",
        metavar="BYTES",
        help="work off a backlog in batches of this size",
    )
    add(
        "--once", action="store_true", help="process the input that is there, then stop"
    )
    add(
        "--interval",
        default=RunConfig.interval,
        help="time between batches (%(default)s)",
    )
    add(
        "--keep",
        type=int,
        help=f"snapshots to keep, 0 for all ({job_class.default_keep})",
    )
    add(
        "--keep-going",
        action="store_true",
        help="log output errors instead of stopping",
    )
    if issubclass(job_class, sentiment.PublishingJob):
        add_exclusive = parser.add_mutually_exclusive_group().add_argument
        add_exclusive(
            "--publish-url", help="post each snapshot here instead of logging it"
        )
        add_exclusive(
            "--publish-table",
            metavar="LOCATION",
            help="append each snapshot to these payloads",
        )
        add(
            "--dashboard-id",
            type=int,
            default=0,
            help="the receiver in that table (%(default)s)",
        )
        add(
            "--republish",
            type=float,
            metavar="SECONDS",
            help="resend after so long a silence",
        )
    if job_class is totals.BackfilledTotalsJob:
        add("--archive", required=True, metavar="LOCATION")
        add(
            "--cutover",
            required=True,
            type=datetime.fromisoformat,
            help="as 2024-05-15T00:00Z",
        )


def _add_rule_options(parser: Parser) -> None:
    add = parser.add_argument_group("rules").add_argument
    add("--languages", nargs="+", default=DEFAULT_LANGUAGES, metavar="TAG")
    add(
        "--upper",
        type=float,
        default=Thresholds.upper,
        help="positive above (%(default)s)",
    )
    add(
        "--lower",
        type=float,
        default=Thresholds.lower,
        help="negative below (%(default)s)",
    )
    add(
        "--corrected",
        action="store_true",
        help="match phrases, whole names and trailing tags",
    )
    add("--lexicon", metavar="LOCATION", help="use the output of revise-lexicon")
    add(
        "--vader",
        action="store_true",
        help="score with NLTK's VADER instead of the lexicon",
    )


def _rules(spark: SparkSession, options: Options) -> Rules:
    tables = Tables(spark, options.dictionaries)
    if options.lexicon:
        store = LexiconStore(tables.lexicon, options.lexicon)
        if store.revision() is None:
            raise FileNotFoundError(f"{options.lexicon} holds no revised lexicon")
        tables = Tables(spark, options.dictionaries, lexicon=store.current())
    return Rules(
        tables,
        languages=options.languages,
        thresholds=Thresholds(options.upper, options.lower),
        corrected=options.corrected,
        scorer=ExternalScorer(load_vader) if options.vader else None,
    )


def _run_stream_job(
    kind: type[StreamJob], table: str | None, spark: SparkSession, options: Options
) -> None:
    read_options = (
        {"maxBytesPerTrigger": options.max_batch_size} if options.max_batch_size else {}
    )
    if table is None:
        source = locations.stream_lines(
            spark, options.input, options.format, **read_options
        )
    else:
        source = locations.stream_table(
            spark, table, options.input, options.format, **read_options
        )
    job = _build_job(kind, spark, options)
    if options.once:
        job.catch_up(source).show(truncate=80)
    elif getattr(options, "republish", None):
        _run_until_signalled(
            job.start(source), partial(job.republish, options.republish)
        )
    else:
        _run_until_signalled(job.start(source))


def _run_until_signalled(
    query: StreamingQuery, on_poll: Callable = lambda: None
) -> None:
    """Run until SIGINT or SIGTERM. An interrupted micro-batch is reprocessed on restart."""
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    while not query.awaitTermination(timeout=1):
        if stop_requested.is_set():
            query.stop()
        else:
            on_poll()


def _build_job(
    kind: type[StreamJob], spark: SparkSession, options: Options
) -> StreamJob:
    rules = _rules(spark, options)
    retention = options.keep
    config = RunConfig(
        options.output,
        options.checkpoint,
        options.interval,
        options.keep_going,
        retention,
    )
    if "publish_url" in options:
        return kind(
            rules,
            config,
            sentiment.SnapshotSinks(_build_transport(spark, kind.layout.name, options)),
        )
    if "cutover" in options:
        job = totals.BackfilledTotalsJob(rules, config, options.cutover)
        job.backfill(locations.read_table(spark, "posts", options.archive))
        return job
    return kind(rules, config)


def _build_transport(spark: SparkSession, channel: str, options: Options) -> Transport:
    if options.publish_table:
        return TableTransport(
            spark, options.publish_table, options.dashboard_id, channel
        )
    return HttpTransport(options.publish_url) if options.publish_url else log_payload


def _run_chart_lines(spark: SparkSession, options: Options) -> None:
    """Read one region's trend lines from the output of a live chart job."""
    chart_table = charts.ChartTable(
        Tables(spark, options.dictionaries), f"{options.input}/charts"
    )
    _write_or_show(
        chart_table.lines(options.region).orderBy("dashboard_id", "tick", "topic"),
        options,
    )


def _compact_posts(spark: SparkSession, options: Options) -> None:
    """Compact small files in a scored posts table and print the obsolete files."""
    table = ScoredPostTable(spark, options.table)
    table.compact(options.target_bytes)
    print(*table.obsolete_files(), sep="\n")


def _export_dashboards(
    export: Callable[..., DataFrame], spark: SparkSession, options: Options
) -> None:
    payloads = locations.read_table(spark, "payloads", options.input)
    export(payloads, Tables(spark, options.dictionaries), options.output)


def _run_quarantine(spark: SparkSession, options: Options) -> None:
    """Quarantine feed messages that a relay cannot process, with the rejection reason."""
    exports.quarantine_messages(
        spark.read.load(options.input, options.format), options.output
    )


def _merge_daily_totals(spark: SparkSession, options: Options) -> None:
    """Merge the posts received on one date into the daily totals table."""
    posts = locations.read_table(spark, "posts", options.input)
    DailyTotals(_rules(spark, options), options.output).load(posts, options.load_date)


def _revise_lexicon(spark: SparkSession, options: Options) -> None:
    """Validate a tab-separated lexicon file and upsert it into a stored copy of the lexicon."""
    store = LexiconStore(Tables(spark, options.dictionaries).lexicon, options.output)
    revised = store.revise(locations.read_numbered_lines(spark, options.input))
    revised.groupBy("status").count().show()
    store.refused().groupBy("problem").count().show()


def _train_polarity(spark: SparkSession, options: Options) -> None:
    """Train a polarity model on manually labelled posts and save it."""
    tables = Tables(spark, options.data)
    model_posts = polarity.prepare_model_posts(
        tables.posts, tables.post_labels, Rules(tables)
    )
    polarity.train_polarity(model_posts).save(options.model)


def _predict_polarity(spark: SparkSession, options: Options) -> None:
    """Score posts with a saved polarity model."""
    tables = Tables(spark, options.data)
    posts = deduplicate_text_posts(tables.posts, Rules(tables).in_language())
    model = NaiveBayes.load(spark, options.model)
    workspace.write_and_reload(
        polarity.predict_polarity(posts, model, "post_id"), options.output
    )


def _write_preset(spark: SparkSession, options: Options) -> None:
    """Write the dictionaries for the 2019 Canadian federal election to a directory."""
    for name, table in canada_2019(spark).items():
        workspace.write_and_reload(table, f"{options.output}/{name}.parquet")


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query over a directory of tables."""
    query = all_queries()[options.name]
    query_options = {
        "region": options.region,
        "keys": options.keys,
        "fields": dict(options.fields or ()),
    }
    parameters = {name: value for name, value in query_options.items() if value}
    if unknown := parameters.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"topicpulse: {options.name} takes no --{min(unknown)}")
    _write_or_show(query(spark, options.data, **parameters), options)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        workspace.write_and_reload(result, options.output)
    else:
        result.show(50, truncate=80)
