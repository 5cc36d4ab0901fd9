-- A full snapshot at both ends of every month, compared.
WITH ends AS (
    SELECT month_start::DATE AS month_start, unnest([0, 1]) AS months_on
    FROM generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(month_start)
), snapshots AS (
    SELECT DISTINCT ON (month_start, months_on, espcod) month_start, months_on, espcod, unit, tp_oper
    FROM ends JOIN specialities_changes ON changed_at < month_start + to_months(months_on)
    ORDER BY changed_at DESC, change_id DESC
), presence AS (
    SELECT
        month_start, coalesce(unit, '-2') AS cd_unidade, espcod,
        bool_or(months_on = 0) AS at_start,
        bool_or(months_on = 1) AS at_end
    FROM snapshots
    WHERE espcod IS NOT NULL AND tp_oper IS DISTINCT FROM 'D'
    GROUP BY ALL
)
SELECT
    month_start,
    cd_unidade,
    count(*) FILTER (at_start) AS opening_count,
    count(*) FILTER (NOT at_start) AS entered_count,
    count(*) FILTER (NOT at_end) AS departed_count,
    count(*) FILTER (at_end) AS closing_count
FROM presence
GROUP BY ALL
