"""DuckDB reference SQL for the trend queries."""

from carbon_strata.plans.shared_sql import COUNTRY_YEARS

_EMISSIONS = f"""{COUNTRY_YEARS}, emissions AS (
    SELECT now.country, now.iso_code, now.year, now.co2, earlier.co2 AS co2_before
    FROM country_years now LEFT JOIN country_years earlier
      ON earlier.country = now.country AND earlier.iso_code = now.iso_code AND earlier.year = now.year - 1
    WHERE now.co2 IS NOT NULL
)"""

GLOBAL_CO2_GROWTH = f"""
WITH {_EMISSIONS}, totals AS (SELECT year, count(*) AS countries, sum(co2) AS total_co2 FROM emissions GROUP BY year)
SELECT now.*, CASE WHEN earlier.total_co2 > 0 THEN 100 * (now.total_co2 / earlier.total_co2 - 1) END AS growth_pct,
    sum(now.total_co2) OVER (ORDER BY now.year) AS cumulative_co2
FROM totals now LEFT JOIN totals earlier ON earlier.year = now.year - 1
"""

COUNTRY_YEARLY_TREND = f"""
WITH {_EMISSIONS}
SELECT country, iso_code, year, co2, CASE WHEN co2_before > 0 THEN 100 * (co2 / co2_before - 1) END AS growth_pct,
    sum(co2) OVER (PARTITION BY country, iso_code ORDER BY year) AS cumulative_co2,
    CASE WHEN sum(co2) OVER world > 0 THEN 100 * co2 / sum(co2) OVER world END AS share_pct
FROM emissions
WINDOW world AS (PARTITION BY year)
"""

EMISSION_SHOCK_YEARS = f"""
WITH {_EMISSIONS}
SELECT year, count(*) AS compared, count(*) FILTER (co2 < co2_before) AS falling,
    CASE WHEN sum(co2_before) > 0 THEN 100 * (sum(co2) / sum(co2_before) - 1) END AS change_pct,
    2 * falling > compared AS broad_drop
FROM emissions WHERE co2_before IS NOT NULL GROUP BY year
"""

COUNTRY_DECLINE_SPELLS = f"""
WITH {_EMISSIONS}, falling AS (
    SELECT *, year - row_number() OVER (PARTITION BY country, iso_code ORDER BY year) AS spell
    FROM emissions WHERE co2 < co2_before
), spells AS (
    SELECT country, iso_code, min(year) AS first_year, max(year) AS last_year,
        max(co2_before) AS peak_co2, min(co2) AS trough_co2
    FROM falling GROUP BY country, iso_code, spell
)
SELECT s.*, (
    SELECT min(year) FROM emissions e
    WHERE e.country = s.country AND e.iso_code = s.iso_code AND e.year > s.last_year AND e.co2 >= s.peak_co2
) AS recovery_year
FROM spells s
"""

TOP_POLLUTERS_TOTAL = f"""
WITH {_EMISSIONS}, totals AS (
    SELECT country, iso_code, sum(co2) AS total_co2, count(*) AS known_years FROM emissions GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_co2 DESC, country, iso_code) AS INT) AS place, *,
    CASE WHEN sum(total_co2) OVER () > 0 THEN 100 * total_co2 / sum(total_co2) OVER () END AS share_pct
FROM totals QUALIFY place <= 10
"""

TOP_POLLUTERS_PER_CAPITA = f"""
WITH {COUNTRY_YEARS}, ranked AS (
    SELECT year,
        CAST(row_number() OVER (PARTITION BY year ORDER BY co2_per_capita DESC, country, iso_code) AS INT) AS place,
        country, iso_code, co2_per_capita
    FROM country_years WHERE co2_per_capita IS NOT NULL
)
SELECT now.*, earlier.place AS previous_place
FROM ranked now LEFT JOIN ranked earlier
  ON earlier.country = now.country AND earlier.iso_code = now.iso_code AND earlier.year = now.year - 1
WHERE now.place <= 10
"""

IMPROVERS_AND_WORSENERS = f"""
WITH {COUNTRY_YEARS}
SELECT country, iso_code, min(year) AS first_year, max(year) AS last_year,
    arg_min(co2_per_capita, year) AS first_per_capita, arg_max(co2_per_capita, year) AS last_per_capita,
    (last_per_capita - first_per_capita) / (last_year - first_year) AS change_per_year,
    CASE WHEN last_per_capita < first_per_capita THEN 'improved'
         WHEN last_per_capita > first_per_capita THEN 'worsened' ELSE 'unchanged' END AS verdict
FROM country_years WHERE year BETWEEN 2010 AND 2022 AND co2_per_capita IS NOT NULL
GROUP BY country, iso_code HAVING count(*) >= 2
"""

FILL_GDP_GAPS = f"""
WITH {COUNTRY_YEARS}, known AS (
    SELECT country, iso_code, year, gdp FROM country_years WHERE year BETWEEN 1900 AND 2022 AND gdp IS NOT NULL
), calendar AS (
    SELECT country, iso_code, CAST(unnest(generate_series(min(year), max(year))) AS INT) AS year
    FROM known GROUP BY country, iso_code
)
SELECT c.*,
    CASE WHEN a.year = b.year THEN a.gdp
         ELSE a.gdp + (b.gdp - a.gdp) * (c.year - a.year) / (b.year - a.year) END AS gdp,
    a.year < b.year AS interpolated, greatest(b.year - a.year - 1, 0) AS gap_years
FROM calendar c
ASOF JOIN known a ON a.country = c.country AND a.iso_code = c.iso_code AND c.year >= a.year
ASOF JOIN known b ON b.country = c.country AND b.iso_code = c.iso_code AND c.year <= b.year
"""

GDP_CO2_REGRESSION = f"""
WITH {COUNTRY_YEARS}, logs AS (SELECT year, ln(gdp) AS x, ln(co2) AS y FROM country_years WHERE gdp > 0 AND co2 > 0)
SELECT year, count(*) AS countries,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM logs GROUP BY year HAVING count(*) >= 3
"""

WEALTH_QUINTILE_EFFICIENCY = f"""
WITH {COUNTRY_YEARS}, tiled AS (
    SELECT *, CAST(ntile(5) OVER (PARTITION BY year ORDER BY gdp / population, country, iso_code) AS INT) AS quintile
    FROM country_years WHERE gdp > 0 AND population > 0 AND co2 IS NOT NULL AND co2_per_capita IS NOT NULL
)
SELECT year, quintile, count(*) AS countries, avg(gdp / population) AS avg_gdp_per_capita,
    avg(co2_per_capita) AS avg_co2_per_capita, 1e9 * sum(co2) / sum(gdp) AS kg_per_gdp
FROM tiled GROUP BY ALL
"""

GROWTH_DECOUPLING = f"""
WITH {COUNTRY_YEARS}
SELECT country, iso_code, CAST(floor(year / 10) * 10 AS INT) AS decade, min(year) AS first_year, max(year) AS last_year,
    arg_max(gdp, year) / arg_min(gdp, year) AS gdp_ratio, arg_max(co2, year) / arg_min(co2, year) AS co2_ratio,
    CASE WHEN gdp_ratio <= 1 THEN 'no_growth' WHEN co2_ratio < 1 THEN 'absolute'
         WHEN co2_ratio < gdp_ratio THEN 'relative' ELSE 'coupled' END AS verdict
FROM country_years WHERE gdp > 0 AND co2 > 0
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

CO2_FROM_GDP_MODEL = f"""
WITH {COUNTRY_YEARS}, logs AS (
    SELECT *, ln(gdp) AS g, ln(population) AS p, ln(co2) AS c
    FROM country_years WHERE co2 > 0 AND gdp > 0 AND population > 0
), residuals AS (
    SELECT g, p, c, g - regr_slope(g, p) OVER () * p AS g_alone, p - regr_slope(p, g) OVER () * g AS p_alone
    FROM logs WHERE year < 2010
    QUALIFY min(g) OVER () < max(g) OVER () AND min(p) OVER () < max(p) OVER () AND regr_r2(g, p) OVER () < 1 - 1e-12
), plane AS (
    SELECT regr_slope(c, g_alone) AS per_g, regr_slope(c, p_alone) AS per_p,
        avg(c) - per_g * avg(g) - per_p * avg(p) AS intercept
    FROM residuals HAVING count(*) > 0
), scored AS (
    SELECT country, iso_code, year, co2,
        exp((SELECT intercept FROM plane) + (SELECT per_g FROM plane) * g + (SELECT per_p FROM plane) * p)
            AS expected_co2
    FROM logs WHERE year >= 2010
)
SELECT *, co2 / expected_co2 AS ratio, sqrt(avg(ln(co2 / expected_co2) ^ 2) OVER ()) AS test_rmse
FROM scored WHERE expected_co2 IS NOT NULL
"""

EMISSION_CHANGE_CAUSES = f"""
WITH {COUNTRY_YEARS}, factors AS (
    SELECT *, CAST(floor(year / 10) * 10 AS INT) AS decade, gdp / population AS wealth, co2 / gdp AS intensity
    FROM country_years WHERE gdp > 0 AND co2 > 0 AND population > 0
), ends AS (
    SELECT country, iso_code, decade, arg_min(factors, year) AS a, arg_max(factors, year) AS b
    FROM factors GROUP BY ALL HAVING count(*) >= 2
), weighted AS (
    SELECT *, CASE WHEN a.co2 = b.co2 THEN a.co2 ELSE (b.co2 - a.co2) / ln(b.co2 / a.co2) END AS weight FROM ends
)
SELECT country, iso_code, decade, a.year AS first_year, b.year AS last_year, b.co2 - a.co2 AS co2_change,
    weight * ln(b.population / a.population) AS population_effect, weight * ln(b.wealth / a.wealth) AS wealth_effect,
    weight * ln(b.intensity / a.intensity) AS intensity_effect
FROM weighted
"""

EMISSION_CONCENTRATION = f"""
WITH {COUNTRY_YEARS}, lorenz AS (
    SELECT year, co2, sum(co2) OVER smallest_first AS up_to_here,
        10 * (count(*) OVER (PARTITION BY year) - row_number() OVER smallest_first) < count(*) OVER (PARTITION BY year)
            AS in_top_tenth
    FROM country_years WHERE co2 > 0
    WINDOW smallest_first AS (PARTITION BY year ORDER BY co2, country, iso_code)
)
SELECT year, count(*) AS countries, 1 - avg(2 * up_to_here - co2) / sum(co2) AS gini,
    100 * sum(co2) FILTER (in_top_tenth) / sum(co2) AS top_tenth_pct
FROM lorenz GROUP BY year
"""
