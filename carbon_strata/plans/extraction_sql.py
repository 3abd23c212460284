"""DuckDB SQL equivalents of the extraction queries."""

from carbon_strata.plans.shared_sql import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    PANEL,
    PANEL_COLUMNS,
    build_csv_ctes,
    format_per_measure,
)

_RAW_CSV_RECORDS = build_csv_ctes("raw_csv_lines")

CSV_SCAN = f"""
WITH {_RAW_CSV_RECORDS}, header AS (
    SELECT DISTINCT generate_subscripts(texts, 1) AS column_no, unnest(texts) AS column_name
    FROM csv_lines WHERE line_no = 1
), cell_values AS (
    SELECT generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell FROM records
)
SELECT CAST(column_no AS INT) AS column_no, column_name,
    CASE WHEN count(cell) = 0 THEN 'double'
         WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '{INTEGER_PATTERN}')) = count(cell)
         THEN 'bigint'
         WHEN bool_and(regexp_full_match(cell, '{NUMBER_PATTERN}')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(cell) AS non_null, (SELECT count(*) FROM records) AS row_count
FROM header LEFT JOIN cell_values USING (column_no)
GROUP BY column_no, column_name
"""

EXTRACT_PANEL = f"""
WITH {_RAW_CSV_RECORDS}
SELECT {PANEL_COLUMNS} FROM records WHERE year BETWEEN 1900 AND 2022 AND iso_code IS NOT NULL
"""

EXTRACT_LINE_AUDIT = f"""
WITH {_RAW_CSV_RECORDS}
SELECT file_name,
    CASE WHEN fault IS NOT NULL THEN fault
         WHEN year IS NULL THEN 'no_year'
         WHEN year NOT BETWEEN 1900 AND 2022 THEN 'out_of_range'
         WHEN iso_code IS NULL THEN 'roll_up'
         ELSE 'extracted' END AS outcome,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM csv_lines
GROUP BY ALL
"""

DELIVERY_UPSERT = f"""
WITH {_RAW_CSV_RECORDS}, {PANEL}, base AS (
    SELECT country, year, iso_code, {format_per_measure("max({m}) AS {m}")} FROM panel
    WHERE country IS NOT NULL AND year IS NOT NULL AND iso_code IS NOT NULL
    GROUP BY ALL
), delivered AS (
    SELECT {PANEL_COLUMNS} FROM records
    WHERE country IS NOT NULL AND year IS NOT NULL AND iso_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, iso_code, year ORDER BY line_id DESC) = 1
)
SELECT country, year, iso_code, {format_per_measure("CASE WHEN d.year IS NULL THEN b.{m} ELSE d.{m} END AS {m}")},
    CASE WHEN b.year IS NULL THEN 'inserted'
         WHEN d.year IS NULL THEN 'kept'
         WHEN list_bool_and([{format_per_measure("b.{m} IS NOT DISTINCT FROM d.{m}")}]) THEN 'unchanged'
         ELSE 'updated' END AS outcome,
    b.co2 AS previous_co2
FROM base b FULL JOIN delivered d USING (country, year, iso_code)
"""
