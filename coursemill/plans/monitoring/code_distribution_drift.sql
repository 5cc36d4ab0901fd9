-- Each value's share in a month, minus its share in the month before.
WITH shares AS (
    SELECT column_name, month_start, code,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, month_start) AS share
    FROM (SELECT *, date_trunc('month', landed_at)::DATE AS month_start FROM specialities_changes)
    UNPIVOT INCLUDE NULLS (
        code FOR column_name IN (espcampus, espturno, espmodalidade, esptipo, tp_oper)
    )
    GROUP BY column_name, month_start, code
), paired AS (
    SELECT column_name, month_start, code, sum(present) AS present, sum(past) AS past
    FROM (
        SELECT column_name, month_start, code, share AS present, 0 AS past FROM shares
        UNION ALL
        SELECT column_name, (month_start + INTERVAL 1 MONTH)::DATE, code, 0, share FROM shares
    )
    GROUP BY ALL
)
SELECT
    column_name,
    month_start,
    sum(abs(present - past)) / 2 AS drift,
    count(*) FILTER (past = 0) AS new_values,
    count(*) FILTER (present = 0) AS lost_values
FROM paired
GROUP BY ALL
HAVING sum(present) > 0 AND sum(past) > 0
