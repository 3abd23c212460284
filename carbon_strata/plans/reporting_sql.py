"""DuckDB SQL equivalents of the history reports."""

from carbon_strata.plans.shared_sql import CURRENT_TIERS, LABEL

_FIXED_POINT_SUM = "CAST(sum({0}) * 10000 AS HUGEINT)"
_ROUNDED_MEAN = f"""
    CAST(sign(sum({{0}})) * ((abs({_FIXED_POINT_SUM}) + 50 * count({{0}})) // nullif(100 * count({{0}}), 0)) * 0.01
         AS DECIMAL({{1}}, 2)) AS {{0}}"""
_WEIGHTED_MEAN = "sum(CAST({0} AS DOUBLE) * data_points) / sum(data_points) FILTER ({0} IS NOT NULL) AS {0}"
_SCALED_PER_WRITE = """CASE WHEN min({0}) OVER one_write < max({0}) OVER one_write
        THEN {0} / stddev_samp({0}) OVER one_write ELSE 0 END"""

_OBSERVATIONS = """observations AS (
    SELECT country, iso_code, batch_id, processing_time, arg_max(cluster, id) AS cluster
    FROM stored_clusters GROUP BY ALL
), steps AS (
    SELECT *, lag(cluster) OVER in_time AS previous, row_number() OVER in_time AS step
    FROM observations WINDOW in_time AS (PARTITION BY country, iso_code ORDER BY processing_time, batch_id)
)"""

CLUSTER_ANALYSIS = f"""
SELECT cluster, count(*) AS country_count,
    {_ROUNDED_MEAN.format("avg_co2", 14)}, {_ROUNDED_MEAN.format("avg_co2_per_capita", 14)},
    {_ROUNDED_MEAN.format("avg_gdp", 19)}, {_ROUNDED_MEAN.format("avg_population", 19)}
FROM stored_clusters GROUP BY cluster ORDER BY cluster
"""

TOP_EMITTERS_BY_CLUSTER = """
SELECT cluster,
    CAST(row_number() OVER (PARTITION BY cluster ORDER BY s.avg_co2 DESC NULLS LAST, country, batch_id, id) AS INT)
        AS place,
    country, CAST(round(s.avg_co2, 2) AS DECIMAL(14, 2)) AS avg_co2,
    CAST(round(avg_co2_per_capita, 2) AS DECIMAL(14, 2)) AS co2_per_capita,
    CAST(round(avg_gdp, 2) AS DECIMAL(19, 2)) AS gdp
FROM stored_clusters s QUALIFY place <= 10
"""

TOP_COUNTRIES_PER_CLUSTER = """
SELECT batch_id, processing_time, cluster,
    CAST(row_number() OVER (
        PARTITION BY batch_id, processing_time, cluster ORDER BY avg_co2 DESC NULLS LAST, country, id
    ) AS INT) AS place,
    country, avg_co2, avg_co2_per_capita, avg_gdp
FROM stored_clusters QUALIFY place <= 5
"""

CLUSTER_OVERVIEW = f"""
WITH {CURRENT_TIERS}
SELECT cluster, {LABEL} AS label, count(*) AS countries, avg(avg_co2) AS avg_co2
FROM current_tiers GROUP BY cluster ORDER BY cluster
"""

RELABEL_CLUSTERS = f"""
WITH numbers AS (
    SELECT batch_id, processing_time, s.cluster AS old_cluster,
        CAST(row_number() OVER (
            PARTITION BY batch_id, processing_time
            ORDER BY {_FIXED_POINT_SUM.format("avg_co2")} * 1000000000000000 // nullif(count(avg_co2), 0), min(country), s.cluster
        ) - 1 AS INT) AS cluster
    FROM stored_clusters s GROUP BY batch_id, processing_time, s.cluster
)
SELECT id, batch_id, country, old_cluster, cluster, {LABEL} AS label
FROM (SELECT * RENAME (cluster AS old_cluster) FROM stored_clusters)
JOIN numbers USING (batch_id, processing_time, old_cluster)
"""

SILHOUETTE_SCORE = f"""
WITH points AS (
    SELECT id, batch_id, processing_time, cluster, {_SCALED_PER_WRITE.format("avg_co2")} AS x,
        {_SCALED_PER_WRITE.format("avg_co2_per_capita")} AS y, {_SCALED_PER_WRITE.format("avg_population")} AS z
    FROM stored_clusters WHERE avg_co2 IS NOT NULL AND avg_co2_per_capita IS NOT NULL AND avg_population IS NOT NULL
    WINDOW one_write AS (PARTITION BY batch_id, processing_time)
), distances AS (
    SELECT batch_id, processing_time, p.id, p.cluster = q.cluster AS is_own,
        avg((p.x - q.x) ^ 2 + (p.y - q.y) ^ 2 + (p.z - q.z) ^ 2) FILTER (p.id <> q.id) AS distance
    FROM points p JOIN points q USING (batch_id, processing_time)
    GROUP BY batch_id, processing_time, p.id, p.cluster, q.cluster
), sides AS (
    SELECT batch_id, processing_time, id, count(*) AS clusters,
        min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM distances GROUP BY ALL
)
SELECT batch_id, processing_time, count(*) AS points, CAST(max(clusters) AS INT) AS clusters,
    CASE WHEN max(clusters) > 1 THEN avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS silhouette
FROM sides GROUP BY batch_id, processing_time
"""

MERGE_PARTIAL_PROFILES = f"""
WITH pieces AS (
    SELECT DISTINCT * EXCLUDE (id, batch_id, cluster, processing_time) FROM stored_clusters WHERE data_points > 0
)
SELECT country, iso_code, count(*) AS pieces, CAST(sum(data_points) AS BIGINT) AS data_points,
    {_WEIGHTED_MEAN.format("avg_co2")}, {_WEIGHTED_MEAN.format("avg_co2_per_capita")},
    {_WEIGHTED_MEAN.format("avg_gdp")}, {_WEIGHTED_MEAN.format("avg_population")},
    min(first_year) AS first_year, max(last_year) AS last_year
FROM pieces GROUP BY country, iso_code
"""

TIER_TRANSITIONS = f"""
WITH {_OBSERVATIONS}
SELECT previous AS from_cluster, cluster AS to_cluster, count(*) AS step_count,
    count(DISTINCT (country, iso_code)) AS countries, count(*) / sum(count(*)) OVER (PARTITION BY previous) AS share
FROM steps WHERE previous IS NOT NULL GROUP BY previous, cluster
"""

TIER_STABILITY = f"""
WITH {_OBSERVATIONS}, marked AS (
    SELECT *, step - row_number() OVER (PARTITION BY country, iso_code, cluster ORDER BY step) AS streak,
        count(*) OVER (PARTITION BY country, iso_code, cluster) AS seen
    FROM steps
), measured AS (SELECT *, count(*) OVER (PARTITION BY country, iso_code, cluster, streak) AS length FROM marked)
SELECT country, iso_code, count(*) AS observations, first(cluster ORDER BY seen DESC, cluster) AS usual_cluster,
    max(seen) / count(*) AS usual_share, count(*) FILTER (cluster <> previous) AS changes, max(length) AS longest_streak
FROM measured GROUP BY country, iso_code
"""

DAILY_TIER_SNAPSHOT = """
WITH dated AS (SELECT *, CAST(processing_time AS DATE) AS written_on FROM stored_clusters), days AS (
    SELECT CAST(unnest(generate_series(min(written_on), max(written_on), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM dated
), states AS (
    SELECT * FROM days JOIN dated ON written_on <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, country, iso_code ORDER BY processing_time DESC, id DESC) = 1
)
SELECT run_date, cluster, count(*) AS countries, avg(avg_co2) AS avg_co2 FROM states GROUP BY ALL
"""

RESULT_TABLE_AUDIT = """
WITH both_tables AS (
    SELECT batch_id, cluster, NULL AS stated FROM stored_clusters
    UNION ALL SELECT batch_id, cluster, num_countries FROM stored_cluster_stats
)
SELECT batch_id, cluster, count(*) - count(stated) AS country_rows, count(stated) AS stats_rows,
    CAST(coalesce(sum(stated), 0) AS BIGINT) AS stated_countries,
    CASE WHEN stats_rows = 0 THEN 'no_stats' WHEN country_rows = 0 THEN 'no_countries'
         WHEN country_rows < stated_countries THEN 'too_few_countries'
         WHEN country_rows > stated_countries THEN 'too_many_countries' ELSE 'ok' END AS status
FROM both_tables GROUP BY batch_id, cluster
"""

REBUILD_CLUSTER_STATS = f"""
WITH undoubled AS (
    SELECT * FROM stored_clusters QUALIFY id = max(id) OVER (PARTITION BY batch_id, processing_time, country, iso_code)
), scores AS ({SILHOUETTE_SCORE.replace("stored_clusters", "undoubled")})
SELECT batch_id, processing_time, cluster, count(*) AS num_countries, avg(avg_co2) AS avg_co2_cluster,
    avg(avg_co2_per_capita) AS avg_co2_per_capita_cluster, avg(avg_gdp) AS avg_gdp_cluster,
    silhouette AS silhouette_score
FROM undoubled LEFT JOIN scores USING (batch_id, processing_time)
GROUP BY ALL
"""

REUSED_BATCH_IDS = """
WITH writes AS (
    SELECT batch_id, processing_time, count(*) AS written,
        processing_time - lag(processing_time) OVER in_time AS pause, lead(processing_time) OVER in_time AS next_time
    FROM stored_clusters GROUP BY batch_id, processing_time
    WINDOW in_time AS (PARTITION BY batch_id ORDER BY processing_time)
)
SELECT batch_id, count(*) AS writes, count(*) FILTER (pause <= INTERVAL 15 SECOND) AS retries,
    count(*) FILTER (pause > INTERVAL 15 SECOND) AS reuses,
    min(processing_time) AS first_time, max(processing_time) AS last_time,
    CAST(sum(written) FILTER (next_time IS NOT NULL) AS BIGINT) AS superseded_rows
FROM writes GROUP BY batch_id HAVING count(*) > 1
"""

SILHOUETTE_TREND = """
WITH writes AS (
    SELECT batch_id, processing_time, CAST(max(silhouette_score) AS DOUBLE) AS score
    FROM stored_cluster_stats GROUP BY ALL
)
SELECT CAST(processing_time AS DATE) AS run_date, count(*) AS writes, count(score) AS scored_writes,
    min(score) AS min_score, avg(score) AS mean_score, quantile_cont(score, 0.5) AS median_score,
    max(score) AS max_score
FROM writes GROUP BY ALL
"""

RESULT_APPEND_SINK = """
WITH both_tables AS (
    SELECT 'co2_clusters' AS table_name, batch_id, avg_co2 AS co2, processing_time FROM stored_clusters
    UNION ALL SELECT 'cluster_stats', batch_id, avg_co2_cluster, processing_time FROM stored_cluster_stats
)
SELECT table_name, batch_id, count(*) AS rows_saved, CAST(sum(co2) AS DECIMAL(25, 4)) AS co2_total,
    max(processing_time) AS last_time
FROM both_tables GROUP BY ALL
"""

REPLACE_BATCH_RESULTS = """
SELECT * FROM stored_clusters
QUALIFY processing_time = max(processing_time) OVER (PARTITION BY batch_id)
    AND id = max(id) OVER (PARTITION BY batch_id, processing_time, country, iso_code)
"""

CURRENT_TIER_UPSERT = f"WITH {CURRENT_TIERS} SELECT * FROM current_tiers"

BATCH_LOOKUP = """
WITH lookups AS (
    (SELECT 'latest' AS lookup, batch_id FROM stored_clusters ORDER BY processing_time DESC, id DESC LIMIT 1)
    UNION ALL
    (SELECT 'largest', batch_id FROM stored_clusters GROUP BY batch_id ORDER BY count(*) DESC, batch_id LIMIT 1)
)
SELECT lookup, stored_clusters.* FROM stored_clusters JOIN lookups USING (batch_id)
"""

MIGRATE_HISTORY = """
WITH times AS (
    SELECT batch_id, processing_time FROM stored_clusters
    UNION SELECT batch_id, processing_time FROM stored_cluster_stats
), paused AS (
    SELECT *, processing_time - lag(processing_time) OVER (PARTITION BY batch_id ORDER BY processing_time) AS pause
    FROM times
), begun AS (
    SELECT *, max(processing_time) FILTER (coalesce(pause > INTERVAL 15 SECOND, true))
        OVER (PARTITION BY batch_id ORDER BY processing_time) AS began
    FROM paused
), runs AS (
    SELECT batch_id, processing_time, dense_rank() OVER (ORDER BY began, batch_id) - 1 AS new_batch_id FROM begun
), countries AS (
    FROM stored_clusters JOIN runs USING (batch_id, processing_time)
    QUALIFY row_number() OVER (PARTITION BY new_batch_id, country, iso_code ORDER BY processing_time DESC, id DESC) = 1
), stats AS (
    FROM stored_cluster_stats JOIN runs USING (batch_id, processing_time)
    QUALIFY row_number() OVER (PARTITION BY new_batch_id, cluster ORDER BY processing_time DESC, id DESC) = 1
)
SELECT c.id, new_batch_id, c.batch_id, country, iso_code, avg_co2, cluster, num_countries, silhouette_score,
    coalesce(num_countries = count(*) OVER (PARTITION BY new_batch_id, cluster), false) AS complete
FROM countries c LEFT JOIN stats USING (new_batch_id, cluster)
"""
