"""Licence detection using a positional inverted index of rare template words.

The index has one posting per template word, with its offset and inverse document frequency (IDF)
across templates. A document's words are looked up in the highest-IDF postings, and each hit gives a
candidate start position for its template. The template's other postings are then matched against
the document's words at the same relative positions, and its key phrases are verified. All of this
runs in the JVM, in the task that reads the document, so only the matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import normalized_words, document_key, select_id_and_text
from topicpulse.llm.licence_templates import STANDARD_TEMPLATES, Template
from topicpulse.operators.frames import (
    create_literal_df,
    broadcast_if_small,
    with_column_no_pushdown,
)
from topicpulse.storage.workspace import materialize

# Capped because the index is broadcast. All published open-source licences combined fit easily.
MAX_TEMPLATE_CHARACTERS = 8 << 20

_MATCHES_TYPE = "array<struct<start: int, template: int, label: string, score: double>>"
# English stop words get the lowest IDF, since a small template set understates their frequency.
_STOP_WORDS = (
    "a an and any are as at be by can for from in into is it may not of on or that the this to "
    "under was with you"
).split()
# Allow one position of drift for every `_WORDS_PER_DRIFT` template words, up to `_MAX_DRIFT`.
_WORDS_PER_DRIFT = 8
_MAX_DRIFT = 3


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `matches` (`start`, `template`, `label`, `score`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `start`
    is a zero-based word offset, `template` is an index into `templates`, and matches are sorted by
    both. `score` is the fraction of the template's total IDF matched at the expected positions.
    Templates without key phrases must match verbatim, and every occurrence is reported. Other
    templates tolerate a few changed words.

    Null or empty text has no words or matches, and texts are never truncated. Overlapping and tied
    matches are all kept. Duplicate rows and null ids each produce an output row. Empty input
    produces an empty result, and other columns are ignored.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    anchors, template_postings = _build_inverted_index(
        documents.sparkSession, templates, min_score
    )

    texts = select_id_and_text(documents).select(
        "doc_id", document_key().alias("key"), "text"
    )
    is_sentinel = F.col("position") == 0
    start = F.col("position") - F.col("offset")
    span_start = F.greatest(start - F.col("drift"), F.lit(0))
    hits = (
        with_column_no_pushdown(texts, "words", normalized_words(F.col("text")))
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .join(
            F.broadcast(anchors),
            F.get("words", F.col("position") - 1) == F.col("word"),
            "left",
        )
        .where(is_sentinel | F.col("template").isNotNull())
        .select(
            *("key", "doc_id", "template", "drift"),
            F.size("words").cast("long").alias("n_words"),
            start.alias("start"),
            (start - span_start).alias("lead"),
            F.slice(
                "words", span_start + 1, F.col("length") + 2 * F.col("drift")
            ).alias("stretch"),
        )
    )
    scored = with_column_no_pushdown(
        hits.join(F.broadcast(template_postings), "template", "left"),
        "score",
        _alignment_score(),
    )
    first_match_drift = F.get(
        F.array_compact(F.transform("postings", _posting_drift)), 0
    )
    # The sentinel row with a null template represents the document itself.
    scanned = materialize(
        scored.where(F.col("template").isNull() | (F.col("score") >= min_score))
        .withColumn("start", F.col("start") + first_match_drift)
        .select(
            "key", "doc_id", "n_words", "template", "label", "start", "drift", "score"
        )
    )
    doc_rows = scanned.where("template is null")
    alignments = scanned.where("template is not null")
    match = F.struct(
        F.greatest("start", F.lit(0)).alias("start"), "template", "label", "score"
    )
    sorted_matches = F.sort_array(F.collect_list(match)).alias("matches")
    matches = _select_best_alignments(alignments).groupBy("key").agg(sorted_matches)
    return doc_rows.join(
        broadcast_if_small(matches, alignments.count()), "key", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("matches", F.array().cast(_MATCHES_TYPE)).alias("matches"),
    )


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[Template], min_score: float
) -> tuple[DataFrame, DataFrame]:
    """Return the anchor postings keyed by `word` and all postings grouped by `template`.

    Anchors are a template's highest-IDF words, chosen so that a document missing all of them cannot
    reach the required score. Looking up only the anchors therefore produces no false negatives.
    """
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    template_df = create_literal_df(
        spark, rows, "template int, label string, text string, phrases array<string>"
    )
    is_verbatim = F.size("phrases") == 0
    phrases = F.when(is_verbatim, F.array("text")).otherwise(F.col("phrases"))
    max_drift = F.least(
        F.floor(F.size("words") / _WORDS_PER_DRIFT), F.lit(_MAX_DRIFT)
    ).cast("int")
    template_df = template_df.withColumn(
        "words", normalized_words(F.col("text"))
    ).select(
        *("template", "label"),
        F.transform(
            phrases, lambda phrase: _join_with_padding(normalized_words(phrase))
        ).alias("key_phrases"),
        F.size("words").alias("length"),
        F.when(is_verbatim, 0).otherwise(max_drift).alias("drift"),
        F.when(is_verbatim, 0.0).otherwise(1 - min_score).alias("may_lack"),
        F.posexplode("words").alias("place", "word"),
    )
    doc_freq = F.size(F.collect_set("template").over(Window.partitionBy("word")))
    doc_freq = F.when(F.col("word").isin(_STOP_WORDS), len(templates)).otherwise(
        doc_freq
    )
    template_window = Window.partitionBy("template")
    idf_window = template_window.orderBy(
        F.desc("idf"), F.desc(F.length("word")), "place"
    )
    postings = materialize(
        template_df.withColumn("idf", F.log1p(len(templates) / doc_freq))
        .withColumn("share", F.col("idf") / F.sum("idf").over(template_window))
        .withColumn("ahead", F.sum("share").over(idf_window) - F.col("share"))
    )
    anchors = postings.where(F.col("ahead") <= F.col("may_lack") + 1e-6).select(
        "word", "template", (F.col("place") + 1).alias("offset"), "length", "drift"
    )
    template_postings = postings.groupBy("template", "label", "key_phrases").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "share"))).alias(
            "postings"
        )
    )
    return anchors, template_postings


def _alignment_score() -> Column:
    """Return the fraction of template IDF matched in `stretch`, or 0 if a key phrase is missing."""

    def add_weight(acc: Column, posting: Column) -> Column:
        return acc + F.when(
            _posting_drift(posting).isNotNull(), posting["share"]
        ).otherwise(0.0)

    has_phrases = F.forall(
        "key_phrases",
        lambda phrase: _join_with_padding(F.col("stretch")).contains(phrase),
    )
    return F.when(
        has_phrases, F.round(F.aggregate("postings", F.lit(0.0), add_weight), 6)
    ).otherwise(0.0)


def _posting_drift(posting: Column) -> Column:
    """Return the offset of the posting's word from its expected position in `stretch`.

    The result is null if the word does not occur within the allowed drift.
    """
    expected_pos = F.col("lead") + posting["place"]
    offsets = F.array_prepend(F.sequence(-F.col("drift"), F.col("drift")), 0)
    return F.get(
        F.filter(
            offsets,
            lambda offset: F.get("stretch", expected_pos + offset) == posting["word"],
        ),
        0,
    )


def _join_with_padding(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _select_best_alignments(alignments: DataFrame) -> DataFrame:
    """Deduplicate to one row per occurrence, as an edited notice's anchors may differ on start."""
    start_window = Window.partitionBy("key", "template").orderBy("start")
    is_new_occurrence = F.coalesce(
        F.col("start") - F.lag("start").over(start_window) > F.col("drift"), F.lit(True)
    )
    return (
        alignments.select("key", "template", "label", "start", "drift", "score")
        .distinct()
        .withColumn("is_new", is_new_occurrence.cast("int"))
        .withColumn("occurrence", F.sum("is_new").over(start_window))
        .groupBy("key", "template", "label", "occurrence")
        .agg(F.min("start").alias("start"), F.max("score").alias("score"))
    )
