"""DuckDB reference queries for `dashboards`."""

from topicpulse.plans.common_sql import leaders_sql, next_tick_sql, to_utc_sql
from topicpulse.plans.summaries_sql import TICK_LABEL

_NUMBER = r"'[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'"

# `decoded` holds the sentiment values of accepted payloads; `log` flags which were accepted.
DECODED = f"""
fields AS (
    SELECT payload_id, unnest(split(body, '&')) AS field,
        generate_subscripts(split(body, '&'), 1) AS place
    FROM payloads WHERE channel = 'national'
),
first_fields AS (
    SELECT payload_id, try(url_decode(split_part(field, '=', 1))) AS form_field,
        first(try(url_decode(regexp_extract(field, '(?s)=(.*)', 1))) ORDER BY place) AS number
    FROM fields GROUP BY ALL
),
members AS (
    SELECT payload_id, region, topic,
        json_extract(if(json_valid(body), body, 'null'), '$."' || region || '"."' || topic || '"')
            AS member
    FROM payloads, region_dim, topic_dim WHERE channel = 'regional'
),
decoded AS (
    SELECT payload_id, 'ALL' AS region, topic, try_cast(number AS DOUBLE) AS sentiment
    FROM first_fields JOIN topic_dim USING (form_field)
    WHERE regexp_full_match(number, {_NUMBER})
    QUALIFY count(*) OVER (PARTITION BY payload_id) = (SELECT count(*) FROM topic_dim)
    UNION ALL
    SELECT payload_id, region, topic, try_cast(member ->> '$' AS DOUBLE)
    FROM members
    WHERE json_type(member) = 'VARCHAR' AND regexp_full_match(member ->> '$', {_NUMBER})
),
log AS (
    SELECT payload_id, dashboard_id, channel, {to_utc_sql("received_at")} AS received_at,
        payload_id IN (SELECT payload_id FROM decoded) AS accepted
    FROM payloads
)"""

DECODED_SNAPSHOTS_SQL = f"""
WITH {DECODED}
SELECT payload_id, region, topic, dashboard_id, received_at, sentiment
FROM decoded JOIN log USING (payload_id)
"""


def _charts_sql(channel: str, seconds: int) -> str:
    return f"""
    WITH {DECODED},
    received AS (
        SELECT dashboard_id, received_at, max(payload_id) AS payload_id
        FROM log WHERE accepted AND channel = '{channel}' GROUP BY ALL
    ),
    ticks AS (
        SELECT dashboard_id, unnest(generate_series(
            {next_tick_sql("min(received_at)", seconds)}, {next_tick_sql("max(received_at)", seconds)},
            INTERVAL {seconds} SECOND
        )) AS tick
        FROM received GROUP BY dashboard_id
    )
    SELECT t.dashboard_id, tick, region, topic, {TICK_LABEL}, payload_id, sentiment
    FROM ticks t
    ASOF JOIN received r ON t.dashboard_id = r.dashboard_id AND t.tick > r.received_at
    JOIN decoded USING (payload_id)
    """


NATIONAL_CHARTS_SQL = f"SELECT * EXCLUDE (region) FROM ({_charts_sql('national', 5)})"

REGIONAL_CHARTS_SQL = _charts_sql("regional", 10)

LEADER_MAPS_SQL = f"""
WITH charts AS ({REGIONAL_CHARTS_SQL}),
colours AS ({leaders_sql("charts", "dashboard_id, tick, region")})
SELECT dashboard_id, tick, region, region_name, leader, coalesce(leader_code, 3) AS leader_code
FROM (SELECT * FROM (SELECT DISTINCT dashboard_id, tick FROM charts), region_dim)
LEFT JOIN colours USING (dashboard_id, tick, region)
"""

OUTAGES_SQL = f"""
WITH {DECODED},
gaps AS (
    SELECT dashboard_id, channel, received_at AS gap_start,
        lead(received_at) OVER (PARTITION BY dashboard_id, channel ORDER BY received_at) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM log WHERE accepted
)
SELECT *, (
    SELECT count(*) FROM log
    WHERE NOT accepted AND log.dashboard_id = gaps.dashboard_id AND log.channel = gaps.channel
        AND received_at > gap_start AND received_at < gap_end
) AS rejected_count
FROM gaps WHERE gap_seconds > if(channel = 'national', 5, 10)
"""
