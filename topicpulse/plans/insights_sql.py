"""DuckDB reference queries for `insights`."""

from topicpulse.plans.common_sql import (
    DEDUPLICATED_POSTS,
    SCORED,
    analysis_ctes_sql,
    floor_timestamp_sql,
    explode_hashtags_sql,
    leaders_sql,
    to_utc_sql,
)

_CELLS = (
    "cells AS (SELECT coalesce(region, 'NONE') AS region, topic, polarity FROM scored)"
)
_HOURLY = f"hourly AS (SELECT {floor_timestamp_sql('ts', 3600)} AS hour_start, topic, polarity FROM scored)"
_DEDUPLICATED = analysis_ctes_sql(DEDUPLICATED_POSTS, "once")

POLARITY_BREAKDOWN_SQL = f"""
WITH {SCORED}, {_CELLS}
SELECT r.region, t.topic,
    count(*) FILTER (polarity = 1) AS positive_count,
    count(*) FILTER (polarity = 0) AS neutral_count,
    count(*) FILTER (polarity = -1) AS negative_count,
    avg(polarity) AS sentiment
FROM cells, unnest([cells.region, 'ALL']) r(region), unnest([cells.topic, 'ALL']) t(topic)
GROUP BY ALL
"""

NATIONAL_GAP_SQL = f"""
WITH {SCORED}, {_CELLS},
national AS (
    SELECT topic, count(*) AS total, avg(polarity) AS national_sentiment FROM cells GROUP BY topic
)
SELECT region, topic, count(*) AS post_count, count(*) / total AS share, avg(polarity) AS sentiment,
    national_sentiment, avg(polarity) - national_sentiment AS gap
FROM cells JOIN national USING (topic) GROUP BY region, topic, total, national_sentiment
"""

SHARE_OF_VOICE_SQL = f"""
WITH {SCORED}, {_HOURLY},
hours AS (
    SELECT hour_start, count(*) AS total FROM hourly JOIN topic_dim USING (topic) GROUP BY ALL
)
SELECT hour_start, topic, count(polarity) AS post_count, count(polarity) / total AS share,
    coalesce(avg(polarity), 0) AS sentiment
FROM (SELECT * FROM hours, topic_dim) LEFT JOIN hourly USING (hour_start, topic)
GROUP BY hour_start, topic, total
"""

SHIFT_ALERTS_SQL = f"""
WITH {SCORED}, {_HOURLY},
hours AS (
    SELECT topic, hour_start, count(*) AS post_count, avg(polarity) AS sentiment,
        var_samp(polarity) AS variance
    FROM hourly GROUP BY ALL HAVING count(*) >= 10
),
compared AS (
    SELECT h.*, count(*) AS base_count, avg(polarity) AS base_sentiment,
        var_samp(polarity) AS base_variance
    FROM hours h JOIN hourly b ON b.topic = h.topic
        AND b.hour_start >= h.hour_start - INTERVAL 6 HOUR AND b.hour_start < h.hour_start
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT topic, hour_start, post_count, sentiment, base_count, base_sentiment,
    (sentiment - base_sentiment)
        / nullif(sqrt(variance / post_count + base_variance / base_count), 0) AS z_score,
    if(z_score IS NULL, sentiment <> base_sentiment, abs(z_score) > 2.58) AS alert
FROM compared
"""

AUTHOR_WEIGHTED_SQL = f"""
WITH {SCORED},
authors AS (
    SELECT topic, count(*) AS posts, sum(polarity) AS net, avg(polarity) AS stance
    FROM scored WHERE author_id IS NOT NULL GROUP BY topic, author_id
)
SELECT topic, count(*) AS author_count,
    count(*) FILTER (stance > 0) AS for_count,
    count(*) FILTER (stance < 0) AS against_count,
    avg(stance) AS author_sentiment,
    sum(net) / sum(posts) AS post_sentiment,
    max(posts) / sum(posts) AS top_author_share
FROM authors GROUP BY topic
"""

WITHOUT_REPEATS_SQL = f"""
WITH {SCORED}, {_DEDUPLICATED},
published AS (
    SELECT topic, count(*) AS all_count, avg(polarity) AS all_sentiment FROM scored GROUP BY topic
)
SELECT p.topic, all_count, all_sentiment,
    count(*) FILTER (kind <> 'repost') AS original_count,
    avg(polarity) FILTER (kind <> 'repost') AS original_sentiment,
    count(*) FILTER (kind = 'repost') AS repost_count,
    avg(polarity) FILTER (kind = 'repost') AS repost_sentiment
FROM published p LEFT JOIN once ON once.topic = p.topic AND lang = 'en' GROUP BY ALL
"""

TOP_HASHTAGS_SQL = f"""
WITH {SCORED}
SELECT topic, hashtag,
    (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, hashtag))::INTEGER AS place,
    count(*) AS post_count, avg(polarity) AS sentiment
FROM ({explode_hashtags_sql("scored")}) GROUP BY topic, hashtag QUALIFY place <= 10
"""

WORD_CONTRIBUTIONS_SQL = f"""
WITH {SCORED}
SELECT topic, token, count(*) AS occurrences,
    count(*) FILTER (value * valence < 0) AS flipped,
    coalesce(sum(value) FILTER (value > 0), 0) AS positive_total,
    coalesce(sum(value) FILTER (value < 0), 0) AS negative_total
FROM analysed_values JOIN scored USING (row_id) GROUP BY ALL
"""

STRONGEST_POSTS_SQL = f"""
WITH {_DEDUPLICATED}
SELECT topic, polarity,
    (row_number() OVER (PARTITION BY topic, polarity ORDER BY abs(compound) DESC, post_id))::INTEGER
        AS place,
    post_id, compound, text
FROM once WHERE lang = 'en' AND topic IS NOT NULL AND kind <> 'repost' AND polarity <> 0
QUALIFY place <= 10
"""

INHERITED_TOPICS_SQL = f"""
WITH RECURSIVE {_DEDUPLICATED},
descent AS (
    SELECT post_id, post_id AS source_id, topic, 0 AS hops FROM once WHERE topic IS NOT NULL
    UNION ALL
    SELECT child.post_id, source_id, descent.topic, hops + 1
    FROM descent JOIN once child ON child.parent_id = descent.post_id AND child.topic IS NULL
)
SELECT descent.*, polarity FROM descent JOIN once USING (post_id)
WHERE hops > 0 AND lang = 'en' AND text IS NOT NULL
"""

CASCADES_SQL = f"""
WITH RECURSIVE {_DEDUPLICATED},
nodes AS (
    SELECT post_id, parent_id, if(lang = 'en' AND topic IS NOT NULL, polarity, NULL) AS polarity
    FROM once
),
descent AS (
    SELECT post_id, post_id AS root_id, 0 AS depth, polarity FROM nodes
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT post_id FROM nodes)
    UNION ALL
    SELECT child.post_id, root_id, depth + 1, child.polarity
    FROM descent JOIN nodes child ON child.parent_id = descent.post_id
)
SELECT root_id, count(*) AS post_count, max(depth) AS max_depth, count(polarity) AS scored_count,
    coalesce(sum(polarity), 0)::BIGINT AS polarity_sum, avg(polarity) AS sentiment
FROM descent GROUP BY root_id HAVING count(*) > 1
"""

AUTHOR_SWITCHES_SQL = f"""
WITH {_DEDUPLICATED},
daily AS (
    SELECT author_id, {to_utc_sql("ts")}::DATE AS post_date, topic, avg(polarity) AS sentiment
    FROM once WHERE lang = 'en' AND author_id IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT post_date, coalesce(leader, 'NONE') AS to_topic,
        lag(to_topic) OVER (PARTITION BY author_id ORDER BY post_date) AS from_topic
    FROM ({leaders_sql("daily", "author_id, post_date")})
)
SELECT post_date, from_topic, to_topic, count(*) AS author_count,
    count(*) / sum(count(*)) OVER (PARTITION BY post_date, from_topic) AS share
FROM moves WHERE from_topic IS NOT NULL GROUP BY post_date, from_topic, to_topic
"""
