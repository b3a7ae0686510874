"""Predefined reports, each applying one operator to an entire stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm.corpus import (
    END_OF_DOCUMENT,
    is_held_out,
    read_table,
    get_default_tokenizer_path,
)
from topicpulse.llm.curriculum import STANDARD_MIXTURE, plan_curriculum
from topicpulse.llm.decontamination import find_contamination
from topicpulse.llm.jaccard import JaccardJoin
from topicpulse.llm.language import identify_languages, train_language_model
from topicpulse.llm.licence_templates import FAMILY_NAMES
from topicpulse.llm.licences import scan_licences
from topicpulse.llm.nearest import nearest_neighbours
from topicpulse.llm.personal_data import KINDS, find_personal_data
from topicpulse.llm.substrings import remove_repeated_passages
from topicpulse.llm.token_shards import write_token_shards
from topicpulse.storage.workspace import new_run_path


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: plain span counts and digest, all spans and the obfuscated count."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's removed word count and a digest of its deduplicated text.

    A word is removed if it lies in a 50-word window that also occurs in an earlier document.
    """
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write new token shards and read back each document's stream offset and checksum."""
    shards = write_token_shards(
        read_table(spark, folder, "documents"),
        new_run_path(spark, "token-shards"),
        get_default_tokenizer_path(),
        END_OF_DOCUMENT,
        word_by_word=True,
    )
    return shards.checksums()


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled size and first position in the standard mixture.

    Rows are returned in training order.
    """
    documents = read_table(spark, folder, "documents")
    report_df = plan_curriculum(documents, STANDARD_MIXTURE, carry=["doc_id"]).select(
        *("row.doc_id", "size", "source_size", "target"),
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
    )
    return report_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document names the MIT, Apache or GPL family, and all detected licences."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scan_licences(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).cast("long").alias("first_word"),
        F.array_max(family_matches["start"]).cast("long").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 matches for every 50th embedding, with components quantized to 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % 50 == 0), embeddings, scale=256
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group at a Jaccard similarity threshold of 0.75."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark as matched word and item counts."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out split."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
