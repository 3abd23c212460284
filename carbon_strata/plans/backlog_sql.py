"""DuckDB SQL equivalents of the batch queries over the topic."""

from carbon_strata.plans.shared_sql import MESSAGES, PANEL_COLUMNS, TOPIC_PROFILES

_STORED_PRECISION = {
    "avg_co2": 15,
    "avg_co2_per_capita": 15,
    "avg_gdp": 20,
    "avg_population": 20,
    "avg_co2_recent": 15,
}
_STORED_CASTS = {
    name: f"TRY_CAST(e.{name} AS DECIMAL({digits}, 4))"
    for name, digits in _STORED_PRECISION.items()
}

JSON_DECODE_ROWS = f"WITH {MESSAGES} SELECT message_id, {PANEL_COLUMNS} FROM decoded"

# Floating-point sums are order-dependent, so the last digits may differ from the stored profiles.
PROFILES_IN_STORED_TYPES = f"""
WITH {TOPIC_PROFILES}
SELECT * REPLACE (
        CAST(data_points AS INT) AS data_points, {", ".join(f"{cast} AS {name}" for name, cast in _STORED_CASTS.items())}
    ),
    CASE WHEN length(country) > 100 THEN 'name_too_long' WHEN length(iso_code) > 10 THEN 'code_too_long'
         WHEN {" OR ".join(f"e.{name} IS NOT NULL AND {cast} IS NULL" for name, cast in _STORED_CASTS.items())}
         THEN 'number_out_of_range' END AS reject_reason
FROM eligible e
"""

TOPIC_DELIVERY_AUDIT = f"""
WITH {MESSAGES}, source AS (
    SELECT DISTINCT country, iso_code, year, TRUE AS listed FROM emissions_wide
    WHERE year BETWEEN 1900 AND 2022 AND country IS NOT NULL AND iso_code IS NOT NULL
), arrived AS (SELECT country, iso_code, year, count(*) AS copies FROM country_messages GROUP BY ALL)
SELECT country, iso_code, count(copies) FILTER (listed) AS delivered_years,
    count(*) - count(copies) AS missing_years, count(*) - count(listed) AS extra_years,
    CAST(coalesce(sum(copies), 0) AS BIGINT) AS messages, coalesce(max(copies), 0) AS most_copies
FROM source FULL JOIN arrived USING (country, iso_code, year)
GROUP BY ALL
"""

BATCH_SPLIT_BIAS = f"""
WITH {MESSAGES}, in_pieces AS (
    SELECT *, count(*) OVER piece AS piece_size, avg(co2) FILTER (isfinite(co2)) OVER piece AS piece_mean
    FROM country_messages WINDOW piece AS (PARTITION BY country, iso_code, batch_id)
)
SELECT country, iso_code, count(DISTINCT batch_id) AS batches, count(*) FILTER (piece_size < 5) AS wasted_messages,
    avg(co2) FILTER (isfinite(co2)) AS whole_avg_co2,
    min(piece_mean) FILTER (piece_size >= 5) AS min_avg_co2, max(piece_mean) FILTER (piece_size >= 5) AS max_avg_co2
FROM in_pieces GROUP BY country, iso_code
"""

APPROX_FREQUENT_COUNTRIES = f"""
WITH {MESSAGES}
SELECT country, count(*) AS estimated_messages, CAST(sum(count(*)) OVER () AS BIGINT) AS total_messages
FROM decoded WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY country QUALIFY 1000 * estimated_messages >= total_messages
"""
