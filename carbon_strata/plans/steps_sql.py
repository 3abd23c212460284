"""DuckDB SQL equivalents of the individual pipeline steps."""

from carbon_strata.plans.shared_sql import (
    MESSAGES,
    NAN_AS_NULL,
    PANEL,
    PANEL_COLUMNS,
    PANEL_PROFILES,
    TOPIC_PROFILES,
)

SELECT_PANEL_COLUMNS = f"SELECT {PANEL_COLUMNS} FROM emissions_wide"

FILTER_YEAR_RANGE = (
    f"SELECT {PANEL_COLUMNS} FROM emissions_wide WHERE year BETWEEN 1900 AND 2022"
)

DROP_INCOMPLETE_ROWS = f"WITH {PANEL} SELECT * FROM panel WHERE COLUMNS(*) IS NOT NULL"

YEAR_EXTENT = "SELECT min(year) AS min_year, max(year) AS max_year FROM emissions_wide"

YEAR_BIN = """
WITH dated AS (SELECT country, iso_code, year, min(year) OVER () AS origin FROM emissions_wide)
SELECT country, iso_code, year,
    CASE WHEN year > origin THEN CAST(origin + 10 * (ceil((year - origin) / 10) - 1) AS INT) END AS bin_low,
    bin_low + 10 AS bin_high
FROM dated
"""

CSV_SINK = f"""
WITH {PANEL} SELECT * REPLACE (nullif(country, '') AS country, nullif(iso_code, '') AS iso_code) FROM panel
"""

MESSAGE_PUBLISH = f"WITH {PANEL} SELECT * FROM panel"

MESSAGE_STREAM_SOURCE = """
SELECT * EXCLUDE (payload), CAST(coalesce(octet_length(payload), 0) AS INT) AS payload_bytes FROM topic_messages
"""

REQUIRE_KEYS = f"""
WITH {MESSAGES} SELECT message_id, {PANEL_COLUMNS} FROM decoded WHERE country IS NOT NULL AND year IS NOT NULL
"""

NAN_TO_NULL = f"WITH {MESSAGES} SELECT message_id, country, year, iso_code, {NAN_AS_NULL} FROM decoded"

DROP_AGGREGATE_ENTITIES = f"""
WITH {MESSAGES} SELECT message_id, {PANEL_COLUMNS} FROM decoded WHERE iso_code NOT IN ('NaN', '"NaN"')
"""

FILTER_ELIGIBLE_COUNTRIES = f"WITH {TOPIC_PROFILES} SELECT * FROM eligible"

RECENT_AVERAGE = f"WITH {PANEL_PROFILES} SELECT country, iso_code, avg_co2, avg_co2_recent FROM profiles"

ASSEMBLE_FEATURES = f"""
WITH {PANEL_PROFILES}
SELECT country, iso_code, feature, value
FROM complete UNPIVOT (value FOR feature IN (avg_co2, avg_co2_per_capita, avg_population))
"""
