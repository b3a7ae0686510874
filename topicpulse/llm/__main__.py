"""`python -m topicpulse.llm REPORT --data FOLDER`: run a predefined report over a corpus."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from topicpulse.llm import queries
from topicpulse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected report."""
    reports = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="topicpulse.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in reports.items()
        ),
    )
    parser.add_argument(
        "report", choices=reports, metavar="REPORT", help="one of those below"
    )
    parser.add_argument("--data", required=True, metavar="LOCATION")
    parser.add_argument(
        "--output", metavar="LOCATION", help="write Parquet instead of printing"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result = reports[options.report](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=80)


if __name__ == "__main__":
    main()
