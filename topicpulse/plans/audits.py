"""Audit and maintenance queries for the keyword list, the region aliases and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.batch.lexicon_store import LexiconStore
from topicpulse.operators import audits, evaluation, hashtags, revisions
from topicpulse.operators.relay import filter_by_channel
from topicpulse.operators.totals import grid_cells
from topicpulse.rules import Rules
from topicpulse.sources.schemas import REGIONAL
from topicpulse.sources.tables import Tables
from topicpulse.storage.workspace import new_run_path


def keyword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword matches and sets the topic, and flag any that cannot match."""
    tables = Tables(spark, data_dir)
    return audits.keyword_usage(tables.posts, Rules(tables))


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often posts assigned to one topic also mention another."""
    tables = Tables(spark, data_dir)
    return audits.topic_overlap(tables.posts, Rules(tables))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate hashtags for the keyword list, with the number of posts each would add."""
    tables = Tables(spark, data_dir)
    return hashtags.find_keyword_candidates(tables.posts, Rules(tables))


def hashtag_topic_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's topic affinities, propagated from the keywords by co-occurrence."""
    tables = Tables(spark, data_dir)
    return hashtags.propagate_topics(tables.posts, Rules(tables))


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each alias matches, fails `region_gate`, or is outranked by another region."""
    tables = Tables(spark, data_dir)
    return audits.alias_usage(tables.posts, tables.region_aliases, tables.region_gate)


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unresolved locations that exclude on-topic posts from the regional metrics."""
    tables = Tables(spark, data_dir)
    return audits.unresolved_locations(tables.posts, Rules(tables))


def corrected_rules_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the regional grid would change under the corrected keyword and location rules."""
    tables = Tables(spark, data_dir)
    cells = grid_cells(tables.region_dim, tables.topic_dim)
    return audits.corrected_rules_impact(tables.posts, Rules(tables), cells)


def region_tag_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the relayed lines that the first-bracket rule drops or misassigns, per grid cell."""
    tables = Tables(spark, data_dir)
    cells = grid_cells(tables.region_dim, tables.topic_dim)
    return audits.region_tag_loss(
        filter_by_channel(tables.post_lines, REGIONAL), Rules(tables), cells
    )


def load_lexicon_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revision's valid lines into a stored copy of the lexicon and return the result."""
    tables = Tables(spark, data_dir)
    store = LexiconStore(tables.lexicon, new_run_path(spark, "lexicon"))
    return store.revise(tables.lexicon_lines)


def lexicon_revision_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many posts of each topic change polarity under the revised lexicon."""
    tables = Tables(spark, data_dir)
    revised_lexicon = revisions.merge_revision(
        tables.lexicon, revisions.validate_lines(tables.lexicon_lines)
    )
    return revisions.polarity_changes(tables.posts, Rules(tables), revised_lexicon)


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the lexicon scorer against the manual labels."""
    return evaluation.compute_confusion_matrix(
        _score_labelled_posts(Rules(Tables(spark, data_dir)))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's sentiment over a grid of upper and lower polarity thresholds."""
    tables = Tables(spark, data_dir)
    return evaluation.sweep_thresholds(Rules(tables).score(tables.posts))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that best fit the manual labels and compare them with the defaults."""
    rules = Rules(Tables(spark, data_dir))
    return evaluation.calibrate_thresholds(
        _score_labelled_posts(rules), rules.thresholds
    )


def _score_labelled_posts(rules: Rules) -> DataFrame:
    labelled = evaluation.get_labelled_posts(
        rules.tables.posts, rules.tables.post_labels
    )
    return rules.with_polarity(labelled)
