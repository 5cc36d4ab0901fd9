-- The changes of each feed and day, by how late they landed.
WITH arrivals AS (
    SELECT *,
        (epoch_us(landed_at) - epoch_us(changed_at)) / 3600e6 AS lag_hours,
        max(changed_at) OVER (
            PARTITION BY table_name, code ORDER BY landed_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS newest_before
    FROM (
        SELECT 'specialities' AS table_name, espcod AS code, changed_at, landed_at
        FROM specialities_changes
        UNION ALL SELECT 'courses', curcod, changed_at, landed_at FROM courses_changes
        UNION ALL SELECT 'ed_courses', ecur_cd, changed_at, landed_at FROM ed_courses_changes
        UNION ALL SELECT 'ed_modules', modu_cd, changed_at, landed_at FROM ed_modules_changes
    )
)
SELECT
    table_name,
    landed_at::DATE AS landing_day,
    count(*) AS change_count,
    count(*) FILTER (changed_at IS NULL) AS untimed_count,
    count(*) FILTER (lag_hours < 0) AS ahead_count,
    count(*) FILTER (lag_hours BETWEEN 0 AND 1) AS prompt_count,
    count(*) FILTER (lag_hours > 1 AND lag_hours <= 24) AS delayed_count,
    count(*) FILTER (lag_hours > 24) AS late_count,
    count(code) FILTER (newest_before > changed_at) AS overtaken_count
FROM arrivals
GROUP BY ALL
