"""Explicit schemas for all input tables. Schemas are never inferred at read time."""

SCHEMAS = {
    # One row per delivery, so a redelivered post has multiple rows.
    "posts": (
        "post_id bigint, ts timestamp, received_at timestamp, lang string, text string, "
        "location string, author_id bigint, kind string, parent_id bigint"
    ),
    # Raw feed messages; `value` is normally a single JSON object.
    "raw_messages": "message_id bigint, received_at timestamp, value string",
    # Cleaned lines emitted by the relays; `channel` is 'national' or 'regional'.
    "post_lines": "line_id bigint, received_at timestamp, channel string, value string",
    # Log of snapshot payloads received by dashboards.
    "payloads": (
        "payload_id bigint, dashboard_id bigint, received_at timestamp, channel string, body string"
    ),
    # Manual sentiment labels: 1 positive, 0 neutral, -1 negative.
    "post_labels": "post_id bigint, label int, held_out boolean",
    # Term-to-topic mapping; the lowest `priority` value takes precedence.
    "keywords": "priority bigint, term string, topic string",
    # Dimension tables for the reported topics and regions.
    "topic_dim": "topic string, form_field string, leader_code int, tie_rank int",
    "region_dim": "region string, region_name string",
    # Maps words in a location to regions; the lowest `priority` value takes precedence.
    "region_aliases": "priority bigint, alias string, region string",
    # Prefilter: a location is looked up only if it contains one of these substrings.
    "region_gate": "fragment string",
    # Sentiment lexicon used by the scorer; `kind` is 'word', 'modifier' or 'negator'.
    "lexicon": "token string, kind string, valence double",
    # Raw lines of a tab-separated lexicon revision file.
    "lexicon_lines": "line_no bigint, value string",
}

NATIONAL = "national"
REGIONAL = "regional"
REPOST = "repost"
