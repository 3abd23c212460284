"""DuckDB SQL equivalents of the streaming jobs' output tables after all messages are processed."""

from carbon_strata.plans.shared_sql import (
    CURRENT_TIERS,
    MESSAGES,
    PANEL_COLUMNS,
    TOPIC_PROFILES,
)

_LATEST_MESSAGES = f"""{MESSAGES}, current_messages AS (
    SELECT {PANEL_COLUMNS}, message_id, sent_at FROM country_messages
    QUALIFY row_number() OVER (
        PARTITION BY country, iso_code, year ORDER BY sent_at DESC NULLS LAST, message_id DESC
    ) = 1
)"""

_SCALED_SQUARED_DIFF = """coalesce((({0} - centre.{0})
        / (SELECT CASE WHEN min({0}) < max({0}) THEN stddev_samp({0}) END FROM model_rows)) ^ 2, 0)"""

STREAM_INGEST = (
    f"WITH {MESSAGES} SELECT message_id, {PANEL_COLUMNS} FROM country_messages"
)

STREAM_REJECTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT message_id, producer, arrived_at,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty_payload'
         WHEN coalesce(country, iso_code) IS NULL AND coalesce(year, population, gdp, co2, co2_per_capita) IS NULL
         THEN 'unreadable'
         WHEN country IS NULL THEN 'no_country'
         WHEN year IS NULL THEN 'no_year'
         WHEN iso_code IS NULL OR iso_code IN ('NaN', '"NaN"') THEN 'roll_up' END AS reason,
    CAST(coalesce(octet_length(payload), 0) AS INT) AS payload_bytes
FROM decoded WHERE reason IS NOT NULL
"""

STREAM_DROP_REPLAYS = (
    f"WITH {MESSAGES} SELECT DISTINCT {PANEL_COLUMNS} FROM country_messages"
)

STREAM_LATEST_VALUES = f"WITH {_LATEST_MESSAGES} SELECT * FROM current_messages"

STREAM_CUMULATIVE_PROFILES = f"WITH {TOPIC_PROFILES} SELECT * FROM eligible"

STREAM_YEARLY_TOTALS = f"""
WITH {_LATEST_MESSAGES}
SELECT year, count(*) AS countries, count(*) FILTER (isfinite(co2)) AS known_co2,
    count(*) FILTER (isfinite(gdp)) AS known_gdp, sum(co2) FILTER (isfinite(co2)) AS total_co2
FROM current_messages GROUP BY year
"""

STREAM_TRAFFIC_WINDOWS = f"""
WITH {MESSAGES}, timed AS (
    SELECT *, coalesce(sent_at, arrived_at) AS moment, time_bucket(INTERVAL 15 SECOND, moment) AS window_start
    FROM decoded
)
SELECT window_start, count(*) AS messages, count(*) FILTER (country IS NULL OR year IS NULL) AS unusable,
    count(*) FILTER (arrived_at >= window_start + INTERVAL 15 SECOND) AS late,
    max(epoch_us(arrived_at) - epoch_us(moment)) / 1e6 AS max_delay_seconds
FROM timed GROUP BY window_start
"""

STREAM_PRODUCER_SESSIONS = f"""
WITH {MESSAGES}, paused AS (
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY producer ORDER BY arrived_at) AS pause FROM decoded
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 SECOND) OVER (PARTITION BY producer ORDER BY arrived_at) AS pass_no
    FROM paused
)
SELECT producer, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS messages,
    min(year) AS min_year, max(year) AS max_year
FROM numbered GROUP BY producer, pass_no
"""

STREAM_ASSIGN_TIERS = f"""
WITH {MESSAGES}, {CURRENT_TIERS}, model_rows AS (
    SELECT cluster, avg_co2 AS co2, avg_co2_per_capita AS co2_per_capita, avg_population AS population
    FROM current_tiers WHERE avg_co2 IS NOT NULL AND avg_co2_per_capita IS NOT NULL AND avg_population IS NOT NULL
), centres AS (
    SELECT cluster, avg(co2) AS co2, avg(co2_per_capita) AS co2_per_capita, avg(population) AS population
    FROM model_rows GROUP BY cluster
), candidates AS (
    SELECT *, unnest((SELECT list(centres) FROM centres)) AS centre
    FROM country_messages WHERE isfinite(co2) AND isfinite(co2_per_capita) AND isfinite(population)
), measured AS (
    SELECT message_id, country, year, centre.cluster AS cluster,
        sqrt({" + ".join(map(_SCALED_SQUARED_DIFF.format, ("co2", "co2_per_capita", "population")))}) AS distance
    FROM candidates
)
SELECT * FROM measured QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance, cluster) = 1
"""
