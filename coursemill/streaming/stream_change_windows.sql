-- The changes per day of change time and unit.
SELECT
    changed_at::DATE::TIMESTAMP AS window_start,
    coalesce(unit, '-2') AS cd_unidade,
    count(*) FILTER (NOT late AND tp_oper = 'I') AS insert_count,
    count(*) FILTER (NOT late AND tp_oper = 'U') AS update_count,
    count(*) FILTER (NOT late AND tp_oper = 'D') AS delete_count,
    count(*) FILTER (NOT late AND coalesce(tp_oper, '') NOT IN ('I', 'U', 'D')) AS other_count,
    count(*) FILTER (late) AS late_count
FROM (SELECT *, landed_at > changed_at + INTERVAL 24 HOUR AS late FROM specialities_changes)
WHERE changed_at IS NOT NULL
GROUP BY ALL
