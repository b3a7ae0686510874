"""DuckDB reference queries for `feed`.

DuckDB uses the first value of a duplicate JSON key and accepts some malformed JSON. The tests
check those cases against Python's parser instead.
"""

from topicpulse.plans.common_sql import (
    ANALYSED,
    analysis_ctes_sql,
    clean_text_sql,
    floor_timestamp_sql,
    matched_terms,
    to_utc_sql,
)


def _json_field_sql(path: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    return f"CASE WHEN json_type(doc, '{path}') IN ({allowed_types}) THEN doc ->> '{path}' END"


_DOCUMENTS = "SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM raw_messages"

DECODED_MESSAGES = f"""
SELECT message_id, received_at,
    try_cast({_json_field_sql("$.id", "BIGINT", "UBIGINT")} AS BIGINT) AS post_id,
    {to_utc_sql(f"try_cast({_json_field_sql('$.ts', 'VARCHAR')} AS TIMESTAMPTZ)")} AS ts,
    {_json_field_sql("$.lang", "VARCHAR")} AS lang,
    {_json_field_sql("$.text", "VARCHAR")} AS text,
    try_cast({_json_field_sql("$.user.id", "BIGINT", "UBIGINT")} AS BIGINT) AS author_id,
    {_json_field_sql("$.user.location", "VARCHAR")} AS location
FROM ({_DOCUMENTS})
"""

PARSED_POSTS_SQL = f"""
SELECT * EXCLUDE (received_at) FROM ({DECODED_MESSAGES}) WHERE text IS NOT NULL
"""

POST_FIELDS_SQL = f"SELECT message_id, text, location FROM ({PARSED_POSTS_SQL})"

REJECTED_MESSAGES_SQL = rf"""
SELECT message_id, reason, if(reason = 'no_user', 'regional', 'both') AS scope, value
FROM (
    SELECT message_id, value, CASE
        WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN NOT json_exists(doc, '$.text') THEN 'no_text'
        WHEN json_type(doc, '$.text') <> 'VARCHAR' THEN 'bad_text'
        WHEN json_type(doc, '$.user') IS DISTINCT FROM 'OBJECT' THEN 'no_user'
    END AS reason
    FROM ({_DOCUMENTS})
)
WHERE reason IS NOT NULL
"""

ENGLISH_POSTS_SQL = f"""
SELECT post_id, {to_utc_sql("received_at")} AS received_at, lang FROM posts WHERE lang = 'en'
"""

TRACKED_POSTS_SQL = f"""
SELECT * FROM (
    SELECT post_id, {to_utc_sql("received_at")} AS received_at, {matched_terms("text")} AS matched_terms
    FROM posts WHERE lang = 'en'
)
WHERE matched_terms > 0
"""

ARCHIVE_LINES_SQL = f"""
WITH {ANALYSED}
SELECT {clean_text_sql("text")} || ' [' || region || ']' AS line
FROM analysed WHERE lang = 'en' AND region IS NOT NULL AND {matched_terms("text")} > 0
"""

TAGGED_LINES = r"""
SELECT line_id, value AS text, NULL::VARCHAR AS location,
    CASE WHEN contains(value, '[') THEN regexp_extract(value, '\[([^\[\]]*)', 1) END AS first_tag,
    CASE WHEN value LIKE '%[%]' THEN regexp_extract(value, '\[([^\[]*)\]$', 1) END AS last_tag
FROM post_lines WHERE channel = 'regional'
"""

REGION_TAGS_SQL = f"SELECT line_id, first_tag, last_tag FROM ({TAGGED_LINES})"

FEED_FUNNEL_SQL = f"""
WITH {analysis_ctes_sql(DECODED_MESSAGES)},
stages AS (
    SELECT *, text IS NOT NULL AND lang = 'en' AS english, {matched_terms("text")} > 0 AS tracked
    FROM analysed
)
SELECT {floor_timestamp_sql("received_at", 3600)} AS hour_start,
    count(*) AS message_count,
    count(text) AS parsed_count,
    count(*) FILTER (english) AS english_count,
    count(*) FILTER (english AND tracked) AS tracked_count,
    count(topic) FILTER (english AND tracked) AS topic_count,
    count(region) FILTER (english AND tracked AND topic IS NOT NULL) AS located_count
FROM stages GROUP BY ALL
"""
