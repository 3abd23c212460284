"""DuckDB SQL equivalents of the exploration queries."""

from carbon_strata.plans.shared_sql import PANEL, PANEL_COLUMNS, format_per_measure

_IS_MISSING = "COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)))"

_WIDE_COLUMNS = """wide_columns AS (
    SELECT CAST(row_number() OVER () AS INT) AS column_no, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS column_type
    FROM (DESCRIBE SELECT * FROM emissions_wide)
)"""

_STAGE_QUERIES = {
    "raw": "SELECT * FROM emissions_wide",
    "since_1800": "SELECT * FROM emissions_wide WHERE year >= 1800",
    "seven_columns": "SELECT * FROM panel WHERE year >= 1800",
    "countries_only": "SELECT * FROM panel WHERE year >= 1800 AND iso_code IS NOT NULL",
    "since_1950": "SELECT * FROM panel WHERE year >= 1950",
    "until_2022": "SELECT * FROM panel WHERE year BETWEEN 1950 AND 2022",
    "complete": "SELECT * FROM panel WHERE year BETWEEN 1950 AND 2022 AND COLUMNS(*) IS NOT NULL",
}


def _union_all_stages(template: str) -> str:
    return " UNION ALL ".join(
        template.format(stage=stage, rows=query)
        for stage, query in _STAGE_QUERIES.items()
    )


_STAGE_MISSING_COUNTS = f"""
    SELECT '{{stage}}' AS stage, *, (SELECT count(*) FROM ({{rows}})) AS row_count
    FROM (SELECT count(CASE WHEN {_IS_MISSING} THEN 1 END) FROM ({{rows}}))
    UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))"""
_STAGE_EXTENT = """
    SELECT '{stage}' AS stage, count(DISTINCT country) AS names, min(year) AS min_year, max(year) AS max_year
    FROM ({rows})"""

_MISSING_COUNTS = f"{PANEL}, gaps AS ({_union_all_stages(_STAGE_MISSING_COUNTS)})"
_ANALYSIS_PANEL = (
    f"{PANEL}, analysed AS (SELECT * FROM panel WHERE year BETWEEN 1950 AND 2022)"
)
_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

EXPLORATION_REPORT = f"""
WITH {_MISSING_COUNTS}, extents AS ({_union_all_stages(_STAGE_EXTENT)})
SELECT stage, row_count, CAST(count(*) AS INT) AS column_count, CAST(sum(missing_count) AS BIGINT) AS missing_cells,
    CAST(count(*) FILTER (missing_count > 0) AS INT) AS columns_with_gaps, names, min_year, max_year
FROM gaps JOIN extents USING (stage)
GROUP BY ALL
"""

EXPORT_EXPLORATION_PANEL = f"""
WITH {PANEL}
SELECT * REPLACE (nullif(country, '') AS country, nullif(iso_code, '') AS iso_code) FROM panel WHERE year >= 1950
"""

TABLE_INFO = f"""
WITH {_MISSING_COUNTS}, {_WIDE_COLUMNS}
SELECT column_no, column_name, column_type, row_count - missing_count AS non_null, row_count,
    CAST(count(*) OVER () AS INT) AS column_count
FROM wide_columns JOIN gaps USING (column_name)
WHERE stage = 'raw'
"""

PREVIEW = f"""
WITH {_ANALYSIS_PANEL}
SELECT CAST(row_number() OVER (ORDER BY {PANEL_COLUMNS}) AS INT) AS place, * FROM analysed QUALIFY place <= 5
"""

MISSING_RANKING = f"""
WITH {_MISSING_COUNTS}
SELECT stage, column_name, 100 * missing_count / row_count AS missing_pct,
    CAST(row_number() OVER (PARTITION BY stage ORDER BY missing_count DESC, column_name) AS INT) AS place
FROM gaps
WHERE missing_count > 0 AND stage IN ('raw', 'since_1800', 'seven_columns', 'since_1950')
"""

MISSING_SUMMARY = f"""
WITH {_MISSING_COUNTS}, divided AS (
    SELECT *, 10000 * missing_count // nullif(row_count, 0) AS whole,
        10000 * missing_count % nullif(row_count, 0) AS rest
    FROM gaps WHERE stage IN ('since_1950', 'until_2022')
)
SELECT stage, column_name, missing_count,
    CAST((whole + CASE WHEN 2 * rest > row_count THEN 1 WHEN 2 * rest = row_count THEN whole % 2 ELSE 0 END) * 0.01
         AS DECIMAL(5, 2)) AS missing_pct
FROM divided
"""

MISSING_BY_YEAR_BIN = f"""
WITH {PANEL}, bins AS (SELECT CAST(unnest(range(min(year), max(year), 10)) AS INT) AS bin_low FROM panel)
SELECT bin_low, bin_low + 10 AS bin_high, count(year) AS row_count,
    100 * (count(year) - count(population)) / nullif(count(year), 0) AS missing_pct
FROM bins LEFT JOIN panel ON year > bin_low AND year <= bin_low + 10
GROUP BY bin_low
"""

COVERAGE_BY_YEAR = f"""
WITH {PANEL}
SELECT year, count(*) AS total, count(gdp) AS known, count(*) - count(gdp) AS unknown
FROM panel WHERE year >= 1950 GROUP BY year
"""

DUPLICATE_ROW_COUNT = f"""
WITH versions AS (SELECT DISTINCT CASE WHEN NOT ({_IS_MISSING}) THEN COLUMNS(*) END FROM emissions_wide)
SELECT *, row_count - distinct_rows AS duplicate_rows
FROM (SELECT (SELECT count(*) FROM emissions_wide) AS row_count, count(*) AS distinct_rows FROM versions)
"""

AGGREGATE_ENTITIES = """
SELECT country, count(*) AS row_count, count(*) OVER () AS entity_total
FROM emissions_wide WHERE year >= 1800 AND iso_code IS NULL GROUP BY country
"""

VALUE_COUNTS = f"""
WITH {_ANALYSIS_PANEL}
SELECT country, count(*) AS row_count FROM analysed WHERE country IS NOT NULL
GROUP BY country ORDER BY row_count DESC, country
"""

DESCRIBE_NUMERIC = f"""
WITH {_ANALYSIS_PANEL}, cells AS (
    SELECT * FROM analysed UNPIVOT (x FOR column_name IN (co2_per_capita, co2, gdp)) WHERE isfinite(x)
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('co2_per_capita'), ('co2'), ('gdp')) AS described(column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

CORRELATION_MATRIX = f"""
WITH {_ANALYSIS_PANEL}, numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM analysed), cells AS (
    SELECT row_no, name, value FROM numbered UNPIVOT (value FOR name IN ({format_per_measure("{m}")})) WHERE isfinite(value)
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y FROM cells a JOIN cells b USING (row_no)
), named AS (
    SELECT *, unnest([{format_per_measure("'{m}'")}]) AS column_b FROM (SELECT unnest([{format_per_measure("'{m}'")}]) AS column_a)
)
SELECT column_a, column_b, count(x) AS pair_count, {_PEARSON} AS correlation
FROM named LEFT JOIN pairs USING (column_a, column_b)
GROUP BY ALL
"""

FEATURE_CORRELATION_SCREEN = f"""
WITH {_WIDE_COLUMNS}, taken AS (
    SELECT * EXCLUDE (country, year, iso_code) FROM emissions_wide
    WHERE year >= 1800 AND iso_code IS NOT NULL AND isfinite(co2)
), pairs AS (
    SELECT column_name, x, co2 AS y FROM taken UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (co2))))
    WHERE isfinite(x)
)
SELECT column_name, count(x) AS pair_count, 100 * count(x) / nullif((SELECT count(*) FROM taken), 0) AS coverage_pct,
    {_PEARSON} AS correlation
FROM wide_columns LEFT JOIN pairs USING (column_name)
WHERE column_type = 'double' AND column_name <> 'co2'
GROUP BY column_name
"""

TOP_COUNTRIES_BY_MEAN = f"""
WITH {_ANALYSIS_PANEL}, means AS (
    SELECT country, CASE WHEN NOT isnan(avg(co2)) THEN avg(co2) END AS mean_co2
    FROM analysed WHERE country IS NOT NULL GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY mean_co2 DESC NULLS LAST, country) AS INT) AS place, *
FROM means QUALIFY place <= 10
"""

PANEL_KEY_CONFLICTS = f"""
WITH {PANEL}
SELECT country, year, count(*) AS row_count, count(DISTINCT (iso_code, {format_per_measure("{m}")})) AS versions,
    min(co2) AS min_co2, max(co2) AS max_co2
FROM panel WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY country, year HAVING count(*) > 1
"""

NAME_CODE_CONFLICTS = """
WITH pairs AS (
    SELECT country, iso_code, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
    FROM emissions_wide WHERE country IS NOT NULL AND iso_code IS NOT NULL GROUP BY ALL
)
SELECT country, iso_code,
    count(*) OVER (PARTITION BY iso_code) AS names_for_code, count(*) OVER (PARTITION BY country) AS codes_for_name,
    row_count, first_year, last_year,
    first_value(country) OVER (PARTITION BY iso_code ORDER BY row_count DESC, country) AS main_name
FROM pairs QUALIFY names_for_code > 1 OR codes_for_name > 1
"""

PER_CAPITA_CONSISTENCY = """
WITH compared AS (
    SELECT year, population, 1e6 * co2 / population AS implied, abs(co2_per_capita - implied) AS gap
    FROM emissions_wide
    WHERE country IS NOT NULL AND year IS NOT NULL
      AND isfinite(population) AND isfinite(co2) AND isfinite(co2_per_capita) AND population > 0
)
SELECT year, count(*) AS checked,
    count(*) FILTER (gap > abs(implied) / 100 + 0.0005 + 500 / population) AS mismatches, max(gap) AS largest_gap
FROM compared GROUP BY year
"""
