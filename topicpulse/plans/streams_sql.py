"""DuckDB reference queries for `streams`: each job's expected result, regardless of batching."""

from topicpulse.plans.common_sql import (
    GRID,
    SCORED,
    TOTALS,
    analysis_ctes_sql,
    clean_text_sql,
    floor_timestamp_sql,
    explode_hashtags_sql,
    leaders_sql,
    matched_terms,
    next_tick_sql,
    to_utc_sql,
)
from topicpulse.plans.dashboards_sql import (
    DECODED,
    LEADER_MAPS_SQL,
    NATIONAL_CHARTS_SQL,
    REGIONAL_CHARTS_SQL,
)
from topicpulse.plans.feed_sql import DECODED_MESSAGES, TAGGED_LINES

_RELAYED = analysis_ctes_sql(
    f"SELECT * FROM ({DECODED_MESSAGES}) WHERE lang = 'en' AND {matched_terms('text')} > 0"
)
_NATIONAL_LINES = analysis_ctes_sql(
    "SELECT value AS text, NULL::VARCHAR AS location FROM post_lines WHERE channel = 'national'"
)
_ON_TOPIC = "scored AS (SELECT * FROM analysed WHERE topic IS NOT NULL)"

_NATIONAL_SNAPSHOT = f"""
SELECT topic, {TOTALS} FROM topic_dim LEFT JOIN scored USING (topic)
WHERE EXISTS (SELECT 1 FROM scored) GROUP BY ALL
"""

_REGIONAL_SNAPSHOT = f"""
{GRID}, colours AS ({leaders_sql("grid", "region")})
SELECT grid.*, leader, leader_code FROM grid JOIN colours USING (region)
WHERE EXISTS (SELECT 1 FROM scored WHERE scored.region IS NOT NULL)
"""

NATIONAL_LINES_SQL = (
    f"WITH {_RELAYED} SELECT {clean_text_sql('text')} AS line FROM analysed"
)

REGIONAL_LINES_SQL = f"""
WITH {_RELAYED}
SELECT {clean_text_sql("text")} || ' [' || region || ']' AS line FROM analysed WHERE region IS NOT NULL
"""

NATIONAL_FROM_LINES_SQL = f"""
WITH {_NATIONAL_LINES}, {_ON_TOPIC}
SELECT topic, form_field, polarity_sum, post_count, sentiment
FROM ({_NATIONAL_SNAPSHOT}) JOIN topic_dim USING (topic)
"""

REGIONAL_FROM_LINES_SQL = f"""
WITH {analysis_ctes_sql(TAGGED_LINES)},
scored AS (SELECT first_tag AS region, topic, polarity FROM analysed WHERE topic IS NOT NULL),
{GRID}
SELECT * EXCLUDE (region_name) FROM grid
WHERE EXISTS (SELECT 1 FROM scored WHERE scored.region IS NOT NULL)
"""

NATIONAL_FROM_FEED_SQL = f"WITH {_RELAYED}, {_ON_TOPIC} {_NATIONAL_SNAPSHOT}"

REGIONAL_FROM_FEED_SQL = f"""
SELECT * EXCLUDE (leader) FROM (WITH {_RELAYED}, {_ON_TOPIC}, {_REGIONAL_SNAPSHOT})
"""

NATIONAL_FROM_POSTS_SQL = f"WITH {SCORED} {_NATIONAL_SNAPSHOT}"

REGIONAL_FROM_POSTS_SQL = f"WITH {SCORED}, {_REGIONAL_SNAPSHOT}"

BOTH_SNAPSHOTS_SQL = f"""
WITH {SCORED}, {GRID}
SELECT 'ALL' AS region, * FROM ({_NATIONAL_SNAPSHOT})
UNION ALL
SELECT * EXCLUDE (region_name) FROM grid WHERE EXISTS (SELECT 1 FROM scored)
"""

LATEST_SNAPSHOTS_SQL = f"""
WITH {DECODED},
winners AS (
    SELECT * FROM log WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY dashboard_id, channel ORDER BY received_at DESC, payload_id DESC
    ) = 1
)
SELECT dashboard_id, channel, region, topic, payload_id, received_at, sentiment
FROM winners JOIN decoded USING (payload_id)
"""

APPENDED_POSTS_SQL = f"""
WITH {SCORED}
SELECT post_id, {to_utc_sql("ts")} AS ts, {to_utc_sql("ts")}::DATE AS post_date, topic, region, compound, polarity
FROM scored
"""

SLIDING_TOTALS_SQL = f"""
WITH {SCORED},
windowed AS (
    SELECT *, {floor_timestamp_sql("ts", 900)} - step * INTERVAL 15 MINUTE AS window_start
    FROM scored, range(4) steps(step)
)
SELECT window_start, topic, window_start + INTERVAL 1 HOUR AS window_end, {TOTALS}
FROM windowed GROUP BY ALL
"""

DISTINCT_TOTALS_SQL = f"""
WITH {SCORED}
SELECT topic, {TOTALS} FROM (SELECT DISTINCT post_id, topic, polarity FROM scored) GROUP BY topic
"""

AUTHOR_BURSTS_SQL = f"""
WITH {SCORED},
timed AS (SELECT row_id, author_id, topic, polarity, {to_utc_sql("ts")} AS ts FROM scored),
paused AS (
    SELECT *, ts > lag(ts) OVER writing + INTERVAL 5 MINUTE AS opens
    FROM timed WHERE author_id IS NOT NULL
    WINDOW writing AS (PARTITION BY author_id, topic ORDER BY ts, row_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id, topic ORDER BY ts) AS burst
    FROM paused
)
SELECT author_id, topic, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS post_count, sum(polarity)::BIGINT AS polarity_sum
FROM numbered GROUP BY author_id, topic, burst HAVING count(*) >= 3
"""

TRENDING_HASHTAGS_SQL = f"""
WITH {SCORED},
hourly AS (
    SELECT {floor_timestamp_sql("ts", 3600)} AS hour_start, hashtag, count(*) AS post_count
    FROM ({explode_hashtags_sql("scored")}) WHERE hashtag NOT IN (SELECT term FROM keywords) GROUP BY ALL
),
compared AS (
    SELECT h.*, coalesce(p.post_count, 0) AS previous_count
    FROM hourly h
    LEFT JOIN hourly p ON p.hashtag = h.hashtag AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, hashtag, (row_number() OVER fastest)::INTEGER AS place,
    post_count, previous_count
FROM compared WHERE post_count > previous_count
WINDOW fastest AS (PARTITION BY hour_start ORDER BY post_count - previous_count DESC, hashtag)
QUALIFY place <= 5
"""

RESUMED_TOTALS_SQL = f"""
WITH {SCORED}
SELECT topic, count(*) FILTER (received_at < TIMESTAMPTZ '2024-05-14 12:00:00+00') AS count_at_stop,
    {TOTALS}
FROM scored GROUP BY topic
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH {SCORED},
slots AS (
    SELECT slot_start, row_number() OVER (ORDER BY slot_start) - 1 AS batch_id
    FROM (SELECT DISTINCT {floor_timestamp_sql("received_at", 43200)} AS slot_start FROM posts)
)
SELECT slot_start, topic, batch_id, {TOTALS}
FROM slots JOIN scored ON {to_utc_sql("received_at")} < slot_start + INTERVAL 12 HOUR GROUP BY ALL
"""

BACKFILLED_TOTALS_SQL = f"""
WITH {SCORED}
SELECT region, topic,
    count(*) FILTER (received_at < TIMESTAMPTZ '2024-05-15 00:00:00+00') AS backfill_count, {TOTALS}
FROM scored WHERE region IS NOT NULL GROUP BY ALL
"""

DAILY_TOTALS_SQL = f"""
WITH {SCORED}
SELECT {to_utc_sql("ts")}::DATE AS post_date, coalesce(region, 'NONE') AS region, topic, {TOTALS},
    max({to_utc_sql("received_at")})::DATE AS last_load_date
FROM scored GROUP BY ALL
"""

LIVE_CHARTS_SQL = f"""
SELECT dashboard_id, 'national' AS channel, tick, 'ALL' AS region, topic, tick_label, payload_id,
    sentiment, NULL::INTEGER AS leader_code
FROM ({NATIONAL_CHARTS_SQL})
UNION ALL
SELECT dashboard_id, 'regional', tick, region, topic, tick_label, payload_id, sentiment, leader_code
FROM ({REGIONAL_CHARTS_SQL}) JOIN ({LEADER_MAPS_SQL}) USING (dashboard_id, tick, region)
"""


def _published_lines_sql(
    channel: str, refresh_seconds: int, region_expr: str, region_table: str
) -> str:
    return f"""(
    WITH counted AS (
        SELECT {next_tick_sql("received_at", 2)} AS slot, {region_expr} AS region, topic, polarity
        FROM scored WHERE {region_expr} IS NOT NULL
    ),
    running AS (
        SELECT slot, region, topic, sum(sum(polarity)) OVER w / sum(count(*)) OVER w AS sentiment
        FROM counted GROUP BY slot, region, topic
        WINDOW w AS (PARTITION BY region, topic ORDER BY slot)
    ),
    ticks AS (
        SELECT last_slot, unnest(generate_series(
            {next_tick_sql("(SELECT min(slot) FROM counted)", refresh_seconds)},
            {next_tick_sql("last_slot", refresh_seconds)}, INTERVAL {refresh_seconds} SECOND
        )) AS tick
        FROM (SELECT {next_tick_sql("max(received_at)", 2)} AS last_slot FROM raw_messages)
    ),
    points AS (
        SELECT tick, region, topic,
            least(last_slot, {floor_timestamp_sql("tick - INTERVAL 1 SECOND", 2)}) AS published_at
        FROM ticks, {region_table}, topic_dim
    )
    SELECT '{channel}' AS channel, p.*, coalesce(sentiment, 0) AS sentiment
    FROM points p
    ASOF LEFT JOIN running r ON p.region = r.region AND p.topic = r.topic AND published_at >= slot
    )"""


PUBLISHED_LINES_SQL = f"""
WITH {_RELAYED}, {_ON_TOPIC}
{_published_lines_sql("national", 5, "'ALL'", "(SELECT 'ALL' AS region)")}
UNION ALL
{_published_lines_sql("regional", 10, "scored.region", "region_dim")}
"""

TOTALS_AFTER_DELETIONS_SQL = f"""
WITH {_RELAYED}, {_ON_TOPIC},
notices AS (
    SELECT try_cast(member AS BIGINT) AS post_id
    FROM (
        SELECT json_extract(if(json_valid(value), value, 'null'), '$.delete.id') AS member
        FROM ({DECODED_MESSAGES}) JOIN raw_messages USING (message_id) WHERE text IS NULL
    )
    WHERE json_type(member) IN ('BIGINT', 'UBIGINT')
),
judged AS (
    SELECT topic, deleted, if(deleted, NULL, polarity) AS polarity
    FROM scored LEFT JOIN (SELECT DISTINCT post_id, true AS deleted FROM notices) USING (post_id)
)
SELECT topic, count(*) FILTER (deleted) AS deleted_count, {TOTALS}
FROM topic_dim LEFT JOIN judged USING (topic) GROUP BY topic
"""
