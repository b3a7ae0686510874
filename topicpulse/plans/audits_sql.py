"""DuckDB SQL reference queries for `audits`."""

from topicpulse.plans.common_sql import (
    ANALYSED,
    DEDUPLICATED_POSTS,
    GRID,
    SCORED,
    analysis_ctes_sql,
    explode_hashtags_sql,
)
from topicpulse.plans.feed_sql import TAGGED_LINES
from topicpulse.plans.posts_sql import CORRECTED_REGIONS, CORRECTED_TOPICS

KEYWORD_USAGE_SQL = rf"""
WITH {SCORED}
SELECT k.priority, k.term, k.topic, regexp_full_match(k.term, '[a-z#\[]+') AS can_match,
    count(row_id) AS matched_count,
    count(*) FILTER (s.priority = k.priority) AS won_count,
    avg(polarity) FILTER (s.priority = k.priority) AS sentiment
FROM keywords k LEFT JOIN scored s ON list_contains(tokens, k.term)
GROUP BY ALL
"""

TOPIC_OVERLAP_SQL = f"""
WITH {SCORED},
mentions AS (
    SELECT DISTINCT row_id, polarity, s.topic, k.topic AS mentioned_topic
    FROM scored s JOIN keywords k ON list_contains(tokens, k.term)
)
SELECT topic, mentioned_topic, count(*) AS post_count,
    count(*) / (SELECT count(*) FROM scored WHERE scored.topic = m.topic) AS share,
    avg(polarity) AS sentiment
FROM mentions m GROUP BY topic, mentioned_topic
"""

KEYWORD_CANDIDATES_SQL = f"""
WITH {ANALYSED},
uses AS (
    SELECT hashtag, topic FROM ({explode_hashtags_sql("analysed")})
    WHERE lang = 'en' AND hashtag NOT IN (SELECT term FROM keywords)
),
per_hashtag AS (
    SELECT hashtag, count(topic) AS with_topic, count(*) - count(topic) AS gain
    FROM uses GROUP BY ALL
)
SELECT hashtag, topic, count(*) AS support, count(*) / with_topic AS purity, gain
FROM uses JOIN per_hashtag USING (hashtag)
WHERE topic IS NOT NULL
GROUP BY hashtag, topic, with_topic, gain
HAVING count(*) >= 5 AND 5 * count(*) >= 4 * with_topic
"""

HASHTAG_AFFINITIES_SQL = f"""
WITH RECURSIVE {analysis_ctes_sql(DEDUPLICATED_POSTS)},
uses AS (SELECT post_id, hashtag FROM ({explode_hashtags_sql("analysed")}) WHERE lang = 'en'),
anchors AS (SELECT term AS hashtag, arg_min(topic, priority) AS topic FROM keywords GROUP BY term),
edges AS (
    SELECT a.hashtag, b.hashtag AS neighbour,
        count(*) / sum(count(*)) OVER (PARTITION BY a.hashtag) AS weight
    FROM uses a JOIN uses b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag
    WHERE a.hashtag NOT IN (SELECT hashtag FROM anchors)
    GROUP BY a.hashtag, b.hashtag
    UNION ALL
    SELECT hashtag, hashtag, 1 FROM anchors
),
spread AS (
    SELECT 0 AS step, hashtag, topic, 1::DOUBLE AS affinity FROM anchors
    UNION ALL
    SELECT step + 1, edges.hashtag, topic, sum(weight * affinity)
    FROM spread JOIN edges ON spread.hashtag = edges.neighbour
    WHERE step < 10 GROUP BY ALL
)
SELECT hashtag, topic, affinity FROM spread ANTI JOIN anchors USING (hashtag) WHERE step = 10
"""

ALIAS_USAGE_SQL = f"""
WITH {ANALYSED}
SELECT a.priority, alias, a.region,
    count(row_id) AS matched_count,
    count(*) FILTER (NOT gate_open) AS gated_count,
    count(*) FILTER (p.region <> a.region) AS outranked_count,
    count(*) FILTER (p.region = a.region) AS resolved_count
FROM region_aliases a
LEFT JOIN analysed p ON list_contains(regexp_extract_all(normalized, '[^ ]+'), alias)
GROUP BY ALL
"""

UNRESOLVED_LOCATIONS_SQL = f"""
WITH {SCORED}
SELECT trim(normalized) AS place, if(alias_region IS NULL, 'no_alias', 'gate') AS reason,
    count(*) AS post_count, count(DISTINCT author_id) AS author_count
FROM scored WHERE region IS NULL AND trim(normalized) <> '' GROUP BY ALL
"""

CORRECTED_RULES_IMPACT_SQL = f"""
WITH {SCORED}, {GRID}, {CORRECTED_TOPICS}, {CORRECTED_REGIONS},
corrected AS (
    SELECT r.region, t.topic, polarity, a.region = r.region AND a.topic = t.topic AS kept
    FROM analysed a JOIN corrected_topics t USING (row_id) JOIN corrected_regions r USING (location)
    WHERE lang = 'en'
)
SELECT region, topic, post_count AS old_count, count(polarity) AS new_count,
    count(*) FILTER (kept) AS kept_count,
    sentiment AS old_sentiment, coalesce(avg(polarity), 0) AS new_sentiment
FROM grid LEFT JOIN corrected USING (region, topic) GROUP BY ALL
"""

REGION_TAG_LOSS_SQL = f"""
WITH {analysis_ctes_sql(TAGGED_LINES)},
lines AS (
    SELECT r.region, t.topic, polarity,
        first_tag IS NOT DISTINCT FROM r.region AS by_first,
        last_tag IS NOT DISTINCT FROM r.region AS by_last
    FROM region_dim r, topic_dim t LEFT JOIN analysed USING (topic)
)
SELECT region, topic,
    count(*) FILTER (by_first) AS first_count,
    count(*) FILTER (by_last) AS last_count,
    count(*) FILTER (by_last AND NOT by_first) AS lost_count,
    count(*) FILTER (by_first AND NOT by_last) AS stray_count,
    coalesce(avg(polarity) FILTER (by_first), 0) AS first_sentiment,
    coalesce(avg(polarity) FILTER (by_last), 0) AS last_sentiment
FROM lines GROUP BY ALL
"""

MERGED_LEXICON_SQL = r"""
WITH fields AS (
    SELECT line_no,
        trim(split_part(value, chr(9), 1), ' ' || chr(13)) AS token,
        trim(split_part(value, chr(9), 2), ' ' || chr(13)) AS number
    FROM lexicon_lines
),
revision AS (
    SELECT token, arg_max(try_cast(number AS DOUBLE), line_no) AS revised
    FROM fields
    WHERE token <> '' AND regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?')
        AND try_cast(number AS DOUBLE) BETWEEN -4 AND 4
    GROUP BY token
)
SELECT token, 'word' AS kind, revised AS valence, 'inserted' AS status
FROM revision ANTI JOIN lexicon USING (token)
UNION ALL
SELECT l.token, kind, coalesce(revised, valence), if(revised <> valence, 'updated', 'kept')
FROM lexicon l LEFT JOIN revision r ON l.token = r.token AND kind = 'word'
"""

POLARITY_CHANGES_SQL = f"""
WITH {SCORED}, merged AS ({MERGED_LEXICON_SQL}),
{analysis_ctes_sql("SELECT DISTINCT text, NULL::VARCHAR AS location FROM posts", "rescored", "merged")}
SELECT s.topic, s.polarity AS old_polarity, r.polarity AS new_polarity, count(*) AS post_count,
    count(*) / sum(count(*)) OVER (PARTITION BY s.topic) AS share
FROM scored s JOIN rescored r USING (text)
GROUP BY s.topic, s.polarity, r.polarity
"""

_LABELLED = analysis_ctes_sql(f"""
SELECT * FROM ({DEDUPLICATED_POSTS}) JOIN post_labels USING (post_id)
WHERE label IN (-1, 0, 1) AND text IS NOT NULL
""")

CONFUSION_TABLE_SQL = f"""
WITH {_LABELLED}
SELECT label, polarity, count(row_id) AS post_count,
    count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY label), 0) AS label_share
FROM (SELECT * FROM unnest([-1, 0, 1]) l(label), unnest([-1, 0, 1]) p(polarity))
LEFT JOIN analysed USING (label, polarity)
GROUP BY label, polarity
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED}, cuts AS (SELECT unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DECIMAL(3, 2) AS cut)
SELECT topic, up.cut AS upper_cut, -down.cut AS lower_cut,
    count(*) FILTER (compound > up.cut) AS positive_count,
    count(*) FILTER (compound < -down.cut) AS negative_count,
    count(*) AS post_count,
    (positive_count - negative_count) / post_count AS sentiment
FROM scored, cuts up, cuts down GROUP BY topic, up.cut, down.cut
"""

CALIBRATED_THRESHOLDS_SQL = f"""
WITH {_LABELLED}, cuts AS (SELECT (step * 0.05)::DECIMAL(3, 2) AS cut FROM range(13) steps(step)),
trials AS (
    SELECT *, if(compound > upper_cut, 1, if(compound < lower_cut, -1, 0)) = label AS correct
    FROM (SELECT up.cut AS upper_cut, -down.cut AS lower_cut FROM cuts up, cuts down)
    LEFT JOIN analysed ON true
)
SELECT upper_cut, lower_cut,
    count(*) FILTER (NOT held_out) AS train_count,
    count(*) FILTER (NOT held_out AND correct) AS train_correct,
    count(*) FILTER (held_out) AS test_count,
    count(*) FILTER (held_out AND correct) AS test_correct,
    count(*) FILTER (held_out AND polarity = label) AS default_correct
FROM trials GROUP BY ALL
ORDER BY train_correct DESC, upper_cut, lower_cut DESC LIMIT 1
"""
