"""DuckDB SQL equivalents of the profile queries. The K-means fits cannot be expressed in SQL."""

from carbon_strata.plans.shared_sql import PANEL_PROFILES

_SCALED_FEATURE = """CASE WHEN min(avg_{0}) OVER () < max(avg_{0}) OVER ()
    THEN avg_{0} / stddev_samp(avg_{0}) OVER () ELSE 0 END AS scaled_{0}"""

COUNTRY_PROFILE = f"WITH {PANEL_PROFILES} SELECT * FROM eligible"

COUNTRY_ELIGIBILITY = f"""
WITH {PANEL_PROFILES}
SELECT country, iso_code, count(*) AS data_points,
    CASE WHEN count(*) < 5 THEN 'too_few_rows'
         WHEN count(co2) = 0 THEN 'no_co2'
         WHEN count(co2_per_capita) = 0 THEN 'no_per_capita'
         WHEN count(gdp) = 0 THEN 'no_gdp'
         WHEN count(population) = 0 THEN 'no_population'
         WHEN count(co2) FILTER (year >= 2010) = 0 THEN 'no_recent_co2'
         WHEN bool_or(isinf(co2) OR isinf(co2_per_capita) OR isinf(gdp) OR isinf(population)) THEN 'infinite_value'
         ELSE 'complete' END AS outcome
FROM panel_countries GROUP BY country, iso_code
"""

SCALE_FEATURES = f"""
WITH {PANEL_PROFILES}
SELECT country, iso_code, {_SCALED_FEATURE.format("co2")}, {_SCALED_FEATURE.format("co2_per_capita")}, {_SCALED_FEATURE.format("population")}
FROM complete
"""
