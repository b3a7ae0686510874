"""Shared fixtures: the Spark session, sample tables and small dictionaries."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import append_rows, collect_sorted_rows
from topicpulse import Rules, Tables, build_session
from topicpulse.sources.presets import canada_2019

# Synthetic test data; these are not the valences of any published lexicon.
LEXICON = [
    ("great", "word", 3.0),
    ("win", "word", 2.5),
    ("good", "word", 2.0),
    ("honest", "word", 2.0),
    ("okay", "word", 0.7),
    ("meh", "word", 0.1),
    ("plain", "word", 0.0),
    ("odd", "word", -0.5),
    ("bad", "word", -2.5),
    ("terrible", "word", -3.0),
    ("very", "modifier", 0.293),
    ("slightly", "modifier", -0.293),
    ("not", "negator", 0.0),
    ("isnt", "negator", 0.0),
    ("never", "negator", 0.0),
    ("x", "word", 4.0),
    ("let down", "word", -2.0),
    (";is=0", "word", 4.0),
]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # An offset of 5:45 exposes any hour, date or label that is not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dictionary_rows(spark) -> dict[str, list[tuple]]:
    """Return the rows of the preset dictionaries and the test lexicon, keyed by table name."""
    preset = {name: collect_sorted_rows(df) for name, df in canada_2019(spark).items()}
    return {**preset, "lexicon": LEXICON}


@pytest.fixture(scope="session")
def dictionaries(dictionary_rows, tmp_path_factory) -> str:
    """Write `dictionary_rows` to a temporary directory and return its path."""
    return append_rows(tmp_path_factory.mktemp("dictionaries"), **dictionary_rows)


@pytest.fixture(scope="session")
def rules(spark, dictionaries) -> Rules:
    return Rules(Tables(spark, dictionaries))


@pytest.fixture(scope="session")
def corrected_rules(rules) -> Rules:
    return Rules(rules.tables, corrected=True)


@pytest.fixture
def with_rows(dictionary_rows, tmp_path):
    """Factory that writes the dictionaries and given tables to a directory and returns its path."""
    return lambda **tables: append_rows(
        tmp_path / "tables", **dictionary_rows, **tables
    )
