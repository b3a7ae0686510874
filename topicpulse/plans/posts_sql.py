"""DuckDB reference queries for `posts`."""

from topicpulse.plans.common_sql import ANALYSED, SCORED, clean_text_sql, to_utc_sql

CLEANED_TEXTS_SQL = f"""
WITH {ANALYSED} SELECT post_id, {clean_text_sql("text")} AS cleaned, tokens FROM analysed
"""

TOKENS_SQL = f"WITH {ANALYSED} SELECT post_id, tokens FROM analysed"

KEYWORD_POSTS_SQL = f"""
WITH {ANALYSED}
SELECT post_id, {to_utc_sql("received_at")} AS received_at, text FROM analysed WHERE topic IS NOT NULL
"""

ASSIGNED_TOPICS_SQL = f"""
WITH {ANALYSED} SELECT post_id, priority, term, topic FROM analysed WHERE topic IS NOT NULL
"""

RESOLVED_REGIONS_SQL = f"""
WITH {ANALYSED}
SELECT location, normalized, gate_open, region, count(*) AS post_count
FROM analysed WHERE location IS NOT NULL GROUP BY ALL
"""

NORMALIZED_LOCATIONS_SQL = (
    f"SELECT location, normalized, post_count FROM ({RESOLVED_REGIONS_SQL})"
)

GATED_LOCATIONS_SQL = f"{NORMALIZED_LOCATIONS_SQL} WHERE gate_open"

LOCATED_POSTS_SQL = f"""
WITH {ANALYSED}
SELECT post_id, {to_utc_sql("received_at")} AS received_at, region FROM analysed WHERE region IS NOT NULL
"""

COMPOSITE_KEYS_SQL = f"""
WITH {SCORED}
SELECT post_id, region || '_' || topic AS topic_key FROM scored WHERE region IS NOT NULL
"""

LEXICON_SCORES_SQL = f"""
WITH {ANALYSED} SELECT post_id, hits, compound FROM analysed WHERE text IS NOT NULL
"""

POLARITIES_SQL = f"""
WITH {ANALYSED} SELECT post_id, compound, polarity FROM analysed WHERE text IS NOT NULL
"""

SCORED_POSTS_SQL = f"""
WITH {SCORED}
SELECT post_id, {to_utc_sql("ts")} AS ts, {to_utc_sql("received_at")} AS received_at,
    author_id, topic, region, compound, polarity
FROM scored
"""

# Highest-priority keyword match per row under the corrected rules. Requires the `analysed` CTE.
CORRECTED_TOPICS = """
cut AS (
    SELECT *, regexp_extract(term, '(?s)^(.*?[A-Za-z])#', 1) AS head,
        coalesce(lead(topic) OVER (ORDER BY priority), topic) AS next_topic
    FROM keywords
),
entries AS (
    SELECT priority, 0 AS piece, if(head = '', term, head) AS term, topic FROM cut
    UNION ALL
    SELECT priority, 1, substr(term, len(head) + 1), next_topic FROM cut WHERE head <> ''
),
phrases AS (
    SELECT *, array_to_string(regexp_extract_all(term, '[^ ]+'), ' ') AS phrase FROM entries
),
corrected_topics AS (
    SELECT row_id, post_id, p.term, p.topic
    FROM analysed JOIN phrases p ON phrase <> ''
        AND contains(' ' || array_to_string(tokens, ' ') || ' ', ' ' || phrase || ' ')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY p.priority, piece) = 1
)"""

CORRECTED_TOPICS_SQL = f"""
WITH {ANALYSED}, {CORRECTED_TOPICS} SELECT post_id, term, topic FROM corrected_topics
"""


def _normalize_name_sql(text: str) -> str:
    words = f"regexp_extract_all(strip_accents({text}), '[A-Za-z]+')"
    return f"lower(coalesce(array_to_string({words}, ' '), ''))"


# Resolve each location to a region under the corrected rules. '$' marks the end of a location.
CORRECTED_REGIONS = f"""
folded_regions AS (
    SELECT region, {_normalize_name_sql("region_name")} AS name, {_normalize_name_sql("region")} AS code FROM region_dim
),
spellings AS (
    SELECT region, unnest([name, if(len(code) > 2, code, code || ' $')] || split(name, ' and '))
        AS spelling
    FROM folded_regions
),
places AS (
    SELECT location, count(*) AS post_count, ' ' || {_normalize_name_sql("location")} || ' $ ' AS folded
    FROM posts WHERE location IS NOT NULL GROUP BY location
),
corrected_regions AS (
    SELECT location, region, post_count
    FROM places LEFT JOIN spellings ON spelling <> '' AND contains(folded, ' ' || spelling || ' ')
    QUALIFY row_number() OVER (
        PARTITION BY location ORDER BY strpos(folded, ' ' || spelling || ' '), region
    ) = 1
)"""

CORRECTED_REGIONS_SQL = f"WITH {CORRECTED_REGIONS} SELECT * FROM corrected_regions"
