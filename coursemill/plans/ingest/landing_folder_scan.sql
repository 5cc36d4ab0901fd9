-- The rows that landed in February 2024, with their folder columns.
SELECT
    change_id, espcod, espcampus, curcod, espdesc, tp_oper, dt_atlz,
    2024 AS year, 2 AS month, day(landed_at)::INTEGER AS day
FROM specialities
WHERE date_trunc('month', landed_at) = '2024-02-01'
