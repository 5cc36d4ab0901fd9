-- Each feed's rows per calendar day, against the median of the seven days before.
WITH landings(table_name, landing_day) AS (
    SELECT 'specialities', landed_at::DATE FROM specialities
    UNION ALL SELECT 'unit_mappings', landed_at::DATE FROM unit_mappings
    UNION ALL SELECT 'courses', landed_at::DATE FROM courses
    UNION ALL SELECT 'coordinators', landed_at::DATE FROM coordinators
    UNION ALL SELECT 'ed_courses', landed_at::DATE FROM ed_courses
    UNION ALL SELECT 'ed_modules', landed_at::DATE FROM ed_modules
    UNION ALL SELECT 'ed_history', landed_at::DATE FROM ed_history
), calendar AS (
    SELECT table_name, unnest(generate_series(earliest, latest, INTERVAL 1 DAY))::DATE AS landing_day
    FROM (
        SELECT table_name, min(landing_day) AS earliest, max(landing_day) AS latest
        FROM landings GROUP BY ALL
    )
), volumes AS (
    SELECT c.table_name, c.landing_day, count(l.landing_day) AS row_count
    FROM calendar c LEFT JOIN landings l USING (table_name, landing_day)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN count(*) OVER past = 7 THEN median(row_count) OVER past END::BIGINT AS baseline,
    CASE
        WHEN coalesce(baseline, 0) = 0 THEN 'unknown'
        WHEN row_count = 0 THEN 'silent'
        WHEN row_count > 3 * baseline THEN 'spike'
        WHEN 3 * row_count < baseline THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM volumes
WINDOW past AS (PARTITION BY table_name ORDER BY landing_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
