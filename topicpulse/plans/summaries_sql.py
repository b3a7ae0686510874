"""DuckDB reference queries for `summaries`."""

from topicpulse.plans.common_sql import GRID, SCORED, TOTALS, leaders_sql, next_tick_sql

FILLED_TOPICS_SQL = f"""
WITH {SCORED}
SELECT topic, form_field, {TOTALS} FROM topic_dim LEFT JOIN scored USING (topic) GROUP BY ALL
"""

TOPIC_SENTIMENT_SQL = f"SELECT * EXCLUDE (form_field) FROM ({FILLED_TOPICS_SQL})"

SORTED_MEANS_SQL = f"""
WITH {SCORED} SELECT topic, avg(polarity) AS sentiment FROM scored GROUP BY topic ORDER BY topic
"""

CELL_SENTIMENT_SQL = f"""
WITH {SCORED} SELECT region, topic, {TOTALS} FROM scored WHERE region IS NOT NULL GROUP BY ALL
"""

GRID_SQL = f"WITH {SCORED}, {GRID} SELECT * FROM grid"

NAMED_REGIONS_SQL = f"""
WITH {SCORED}
SELECT region, region_name, {TOTALS} FROM region_dim LEFT JOIN scored USING (region) GROUP BY ALL
"""

REGION_SLICE_SQL = f"""
SELECT topic, region, post_count, sentiment FROM ({GRID_SQL}) WHERE region = 'IN'
"""

REGION_LEADERS_SQL = (
    f"WITH {SCORED}, {GRID} {leaders_sql('grid', 'region, region_name')}"
)

KEYED_MEANS_SQL = f"""
WITH {SCORED}
SELECT topic, avg(polarity) AS sentiment FROM scored GROUP BY topic
UNION ALL
SELECT region || '_' || topic, avg(polarity) FROM scored WHERE region IS NOT NULL GROUP BY ALL
"""

LOOKED_UP_MEANS_SQL = f"""
SELECT * FROM ({KEYED_MEANS_SQL})
WHERE topic IN ('Lanterns', 'Wardens', 'OMA', 'IN_Lanterns', 'BW_OMA', 'QV_OMA')
"""

PREVIEW_SQL = f"""
SELECT region || '_' || topic AS topic_key,
    (row_number() OVER (ORDER BY region || '_' || topic))::INTEGER AS row_no, sentiment
FROM ({CELL_SENTIMENT_SQL}) QUALIFY row_no <= 20
"""

TICK_LABEL = "strftime(tick, '%-H:%-M:%-S') AS tick_label"

TICK_LABELS_SQL = f"SELECT post_id, {next_tick_sql('received_at', 5)} AS tick, {TICK_LABEL} FROM posts"


def _trend_sql(keys: str, dim_tables: str, condition: str, refresh_seconds: int) -> str:
    return f"""
    WITH {SCORED},
    placed AS (SELECT *, {next_tick_sql("ts", refresh_seconds)} AS tick FROM scored WHERE {condition}),
    ticks AS (
        SELECT unnest(generate_series(min(tick), max(tick), INTERVAL {refresh_seconds} SECOND)) AS tick
        FROM placed
    ),
    steps AS (
        SELECT tick, {keys}, {TOTALS}
        FROM (SELECT * FROM ticks, {dim_tables}) LEFT JOIN placed USING (tick, {keys})
        GROUP BY ALL
    )
    SELECT tick, {keys}, (sum(s.post_count) OVER so_far)::BIGINT AS post_count,
        sum(polarity_sum) OVER so_far / greatest(sum(s.post_count) OVER so_far, 1) AS sentiment
    FROM steps s
    WINDOW so_far AS (PARTITION BY {keys} ORDER BY tick)
    """


TOPIC_TREND_SQL = f"""
SELECT tick, topic, {TICK_LABEL}, post_count, sentiment
FROM ({_trend_sql("topic", "topic_dim", "true", 5)})
"""

REGION_TREND_SQL = _trend_sql(
    "region, topic", "region_dim, topic_dim", "region IS NOT NULL", 10
)

LEADER_CHANGES_SQL = f"""
WITH trend AS ({REGION_TREND_SQL}), colours AS ({leaders_sql("trend", "region, tick")})
SELECT region, tick,
    lag(leader_code, 1, 3) OVER (PARTITION BY region ORDER BY tick) AS previous_code,
    leader_code, leader
FROM colours QUALIFY previous_code <> leader_code
"""
