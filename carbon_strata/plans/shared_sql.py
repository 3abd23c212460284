"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

from carbon_strata.functions.csv_cells import MISSING_MARKERS
from carbon_strata.schemas import MEASURES

PANEL_COLUMNS = "country, year, iso_code, population, gdp, co2, co2_per_capita"
IS_COUNTRY = (
    """country IS NOT NULL AND year IS NOT NULL AND iso_code NOT IN ('NaN', '"NaN"')"""
)
LABEL = "CASE cluster WHEN 0 THEN 'Low' WHEN 1 THEN 'Mid' WHEN 2 THEN 'High' ELSE 'cluster_' || cluster END"
INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf"


def format_per_measure(template: str) -> str:
    """Build a select list by substituting each measure name for ``{m}`` in the template."""
    return ", ".join(template.format(m=measure) for measure in MEASURES)


NAN_AS_NULL = format_per_measure("CASE WHEN NOT isnan({m}) THEN {m} END AS {m}")

PANEL = f"panel AS (SELECT country, year, iso_code, {NAN_AS_NULL} FROM emissions_wide)"

COUNTRY_YEARS = f"""country_years AS (
    SELECT country, iso_code, year, {format_per_measure("max({m}) FILTER (isfinite({m})) AS {m}")}
    FROM emissions_wide
    WHERE country IS NOT NULL AND iso_code IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)"""

_JSON_TEXT = """CASE WHEN json_type(doc, '$.{0}') = 'VARCHAR' THEN doc ->> '$.{0}'
        WHEN (doc ->> '$.{0}') = 'NaN' THEN '"NaN"' END AS {0}"""
_JSON_MEASURE = """
        CASE WHEN json_type(doc, '$.{m}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               OR (doc ->> '$.{m}') IN ('NaN', 'Infinity', '-Infinity')
             THEN TRY_CAST(doc ->> '$.{m}' AS DOUBLE) END AS {m}"""

MESSAGES = f"""documents_sent AS (
    SELECT *, CAST(floor(epoch(date_trunc('second', arrived_at)) / 15) AS BIGINT) AS batch_id,
        CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) END AS doc
    FROM topic_messages
), decoded AS (
    SELECT * EXCLUDE (doc), {_JSON_TEXT.format("country")},
        CASE WHEN json_type(doc, '$.year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.year' AS INT) END AS year,
        {_JSON_TEXT.format("iso_code")}, {format_per_measure(_JSON_MEASURE)}
    FROM documents_sent
), country_messages AS (
    SELECT * REPLACE ({NAN_AS_NULL}) FROM decoded WHERE {IS_COUNTRY}
)"""

CURRENT_TIERS = """current_tiers AS (
    SELECT * FROM stored_clusters
    QUALIFY row_number() OVER (PARTITION BY country, iso_code ORDER BY processing_time DESC, id DESC) = 1
)"""


def build_csv_ctes(source_table: str) -> str:
    """Build CTEs that parse raw CSV lines into ``csv_lines`` (cells and reject reason) and valid ``records``."""
    cell_pattern = '("(?:[^"]|"")*"|[^",][^,]*|),'
    null_markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    measure_exprs = ", ".join(
        f"CASE WHEN regexp_full_match(cells[{index}], '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(cells[{index}] AS DOUBLE) END AS {measure}"
        for index, measure in enumerate(MEASURES, start=4)
    )
    return f"""split_lines AS (
    SELECT *, regexp_full_match(line_text || ',', '(?:{cell_pattern})*') AS closed,
        [CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END
         FOR c IN regexp_extract_all(line_text || ',', '{cell_pattern}', 1)] AS texts
    FROM {source_table}
), classified_lines AS (
    SELECT *, [CASE WHEN c NOT IN ({null_markers}) THEN c END FOR c IN texts] AS cells,
        CASE WHEN line_no = 1 THEN 'header'
             WHEN line_text = '' THEN 'empty_line'
             WHEN NOT closed OR len(texts) > (SELECT max(len(texts)) FROM split_lines WHERE line_no = 1)
             THEN 'malformed' END AS fault
    FROM split_lines
), csv_lines AS (
    SELECT *, cells[1] AS country,
        CASE WHEN regexp_full_match(cells[2], '{INTEGER_PATTERN}') THEN TRY_CAST(cells[2] AS INT) END AS year,
        cells[3] AS iso_code, {measure_exprs}
    FROM classified_lines
), records AS (SELECT * FROM csv_lines WHERE fault IS NULL)"""


def build_profile_ctes(source_table: str, group_column: str = "") -> str:
    """Build CTEs that aggregate cleaned rows into ``profiles`` and its ``eligible`` and ``complete`` subsets."""
    return f"""profiles AS (
    SELECT {group_column and group_column + ","} country, iso_code,
        avg(co2) AS avg_co2, avg(co2_per_capita) AS avg_co2_per_capita,
        avg(gdp) AS avg_gdp, avg(population) AS avg_population,
        count(*) AS data_points, min(year) AS first_year, max(year) AS last_year,
        avg(co2) FILTER (year >= 2010) AS avg_co2_recent
    FROM {source_table}
    GROUP BY ALL
), eligible AS (
    SELECT * FROM profiles WHERE data_points >= 5 AND avg_co2 IS NOT NULL AND avg_co2_per_capita IS NOT NULL
), complete AS (
    SELECT * FROM eligible
    WHERE isfinite(avg_co2) AND isfinite(avg_co2_per_capita) AND isfinite(avg_gdp)
      AND isfinite(avg_population) AND isfinite(avg_co2_recent)
)"""


PANEL_PROFILES = f"""{PANEL},
panel_countries AS (SELECT * FROM panel WHERE {IS_COUNTRY} AND year BETWEEN 1900 AND 2022),
{build_profile_ctes("panel_countries")}"""

TOPIC_PROFILES = f"{MESSAGES}, {build_profile_ctes('country_messages')}"

BATCH_PROFILES = f"{MESSAGES}, {build_profile_ctes('country_messages', 'batch_id')}"
