"""Versioned storage for the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicpulse.operators.revisions import validate_lines, invalid_lines, merge_revision
from topicpulse.sources.schemas import SCHEMAS
from topicpulse.storage.versions import VersionedTable


class LexiconStore:
    """Stores revisions of the `base` lexicon. Every revision is retained with its rejected lines."""

    def __init__(self, base: DataFrame, location: str):
        spark = base.sparkSession
        self._base = base
        self._lexicon = VersionedTable(
            spark,
            f"{location}/lexicon",
            f"{SCHEMAS['lexicon']}, status string",
            "revision",
        )
        self._refused = VersionedTable(
            spark,
            f"{location}/refused",
            "line_no bigint, problem string, value string",
            "revision",
        )

    def revision(self) -> int | None:
        """Return the latest revision number, or None if there are no revisions."""
        return self._lexicon.latest_version()

    def current(self) -> DataFrame:
        """Return the latest revision of the lexicon, or the base lexicon if there is none."""
        revision = self.revision()
        return (
            self._base
            if revision is None
            else self._lexicon.read(revision).drop("status")
        )

    def revise(self, lines: DataFrame) -> DataFrame:
        """Upsert valid `(line_no, value)` lines, quarantine the rest and return the new revision."""
        revision = (self.revision() or 0) + 1
        validated = validate_lines(lines)
        self._refused.write(invalid_lines(validated), revision)
        self._lexicon.write(merge_revision(self.current(), validated), revision)
        return self._lexicon.read(revision)

    def refused(self) -> DataFrame:
        """Return the lines rejected in the latest revision, with the reason in `problem`."""
        return self._refused.read(self.revision())
