"""Shared SQL fragments for the DuckDB reference queries used to test the Spark queries.

They favour readability over performance, using joins, window functions and cross joins, and
share no code with the Spark operators.
"""

WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

DEDUPLICATED_POSTS = """
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
"""

TOTALS = """
coalesce(sum(polarity), 0)::BIGINT AS polarity_sum,
count(polarity) AS post_count,
coalesce(avg(polarity), 0) AS sentiment
"""


def clean_text_sql(text: str) -> str:
    """Build an expression that strips unsupported characters and collapses whitespace in `text`."""
    stripped = rf"regexp_replace({text}, '[^a-zA-Z#\[{WHITE_SPACE}]', '', 'g')"
    return f"regexp_replace({stripped}, '[{WHITE_SPACE}]+', ' ', 'g')"


def normalize_location_sql(location: str) -> str:
    """Build an expression that normalizes `location`."""
    return "lower(" + clean_text_sql(f"replace({location}, '#', '')") + ")"


def matched_terms(text: str) -> str:
    """Build an expression that counts the tracked terms in `text`."""

    def tokenize_sql(expr: str) -> str:
        tokens = f"regexp_extract_all({expr}, '#?[A-Za-z0-9_]+')"
        return f"list_transform({tokens}, lambda w: lower(w))"

    return f"""(
        SELECT count(*)::INTEGER FROM keywords k
        WHERE len({tokenize_sql("k.term")}) > 0 AND list_has_all({tokenize_sql(text)}, {tokenize_sql("k.term")})
    )"""


def floor_timestamp_sql(timestamp: str, seconds: int) -> str:
    """Build an expression that floors `timestamp` to a multiple of `seconds`, in UTC."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {to_utc_sql(timestamp)}, TIMESTAMP '1970-01-01')"


def next_tick_sql(timestamp: str, seconds: int) -> str:
    """Build an expression for the first multiple of `seconds` after `timestamp`, in UTC."""
    return f"({floor_timestamp_sql(timestamp, seconds)} + INTERVAL {seconds} SECOND)"


def to_utc_sql(timestamp: str) -> str:
    """Build an expression that converts `timestamp` to UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def analysis_ctes_sql(
    source_query: str, name: str = "analysed", lexicon: str = "lexicon"
) -> str:
    """Build CTEs that apply all analysis rules to a query with `text` and `location` columns.

    The `name` CTE holds the source rows with a `row_id`, tokens, highest-priority keyword, score
    and region. `<name>_values` has one row per sentiment word.
    """

    def adjust_valence_sql(lag_offset: int, weight: float, valence: str) -> str:
        return f"""CASE back{lag_offset}.kind
            WHEN 'modifier' THEN {valence} + sign({valence}) * back{lag_offset}.valence * {weight}
            WHEN 'negator' THEN {valence} * -0.74
            ELSE {valence} END"""

    return f"""
{name}_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, {normalize_location_sql("location")} AS normalized,
        regexp_extract_all(lower({clean_text_sql("text")}), '[^ ]+') AS tokens
    FROM ({source_query})
),
{name}_words AS (
    SELECT row_id, unnest(words) AS token, generate_subscripts(words, 1) AS place,
        list_position(words, 'but') AS contrast
    FROM (SELECT row_id, list_filter(tokens, lambda t: len(t) > 1) AS words FROM {name}_rows)
),
{name}_context AS (
    SELECT row_id, token, place, contrast, kind, valence,
        lag({{'kind': kind, 'valence': valence}}, 1) OVER text_order AS back1,
        lag({{'kind': kind, 'valence': valence}}, 2) OVER text_order AS back2,
        lag({{'kind': kind, 'valence': valence}}, 3) OVER text_order AS back3
    FROM {name}_words LEFT JOIN {lexicon} USING (token)
    WINDOW text_order AS (PARTITION BY row_id ORDER BY place)
),
{name}_values AS (
    SELECT row_id, token, place, valence,
        {adjust_valence_sql(1, 1.0, "valence")} AS v1, {adjust_valence_sql(2, 0.95, "v1")} AS v2, {adjust_valence_sql(3, 0.9, "v2")} AS v3,
        v3 * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS value
    FROM {name}_context WHERE kind = 'word'
),
{name}_scores AS (
    SELECT row_id, count(*) AS hits, sum(value ORDER BY place) AS total
    FROM {name}_values GROUP BY row_id
),
{name}_winners AS (
    SELECT row_id, min(priority) AS priority
    FROM (SELECT row_id, unnest(tokens) AS term FROM {name}_rows) JOIN keywords USING (term)
    GROUP BY row_id
),
{name}_places AS (
    SELECT normalized,
        EXISTS (SELECT 1 FROM region_gate WHERE contains(normalized, fragment)) AS gate_open,
        (SELECT arg_min(region, priority) FROM region_aliases
         WHERE list_contains(regexp_extract_all(normalized, '[^ ]+'), alias)) AS alias_region
    FROM (SELECT DISTINCT normalized FROM {name}_rows)
),
{name} AS MATERIALIZED (
    SELECT r.*, priority, term, topic, gate_open, alias_region,
        CASE WHEN gate_open THEN alias_region END AS region,
        coalesce(s.hits, 0)::INTEGER AS hits,
        coalesce(round(total / sqrt(total * total + 15), 4), 0) AS compound,
        CASE WHEN compound > 0.2 THEN 1 WHEN compound < -0.1 THEN -1 ELSE 0 END AS polarity
    FROM {name}_rows r
    LEFT JOIN {name}_scores s USING (row_id)
    LEFT JOIN {name}_winners USING (row_id)
    LEFT JOIN keywords USING (priority)
    LEFT JOIN {name}_places USING (normalized)
)"""


ANALYSED = analysis_ctes_sql("SELECT * FROM posts")

SCORED = f"{ANALYSED}, scored AS (SELECT * FROM analysed WHERE lang = 'en' AND topic IS NOT NULL)"

# Totals for every combination of reported region and topic. Requires the `scored` CTE.
GRID = f"""
grid AS (
    SELECT region, topic, region_name, {TOTALS}
    FROM (SELECT * FROM region_dim, topic_dim) LEFT JOIN scored USING (region, topic)
    GROUP BY ALL
)"""


def leaders_sql(sentiment_table: str, group_keys: str) -> str:
    """Build a query for the leading topic per `group_keys` in `sentiment_table`."""
    return f"""
    SELECT {group_keys}, sentiment AS best_sentiment,
        CASE WHEN sentiment > 0 THEN topic END AS leader,
        CASE WHEN sentiment > 0 THEN topic_dim.leader_code ELSE 3 END AS leader_code
    FROM {sentiment_table} JOIN topic_dim USING (topic)
    QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY sentiment DESC, tie_rank, topic) = 1
    """


def explode_hashtags_sql(posts_table: str) -> str:
    """Build a query that explodes `posts_table` into one row per post and distinct `hashtag`."""
    distinct_hashtags = "list_distinct(list_filter(tokens, lambda t: t LIKE '#_%'))"
    return f"SELECT *, unnest({distinct_hashtags}) AS hashtag FROM {posts_table}"
