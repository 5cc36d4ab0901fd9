-- The verdict on every row, and on the load.
WITH judged AS (
    SELECT change_id, espcod, nullif(concat_ws(',',
        CASE WHEN coalesce(trim(espcod, ' '), '') = '' THEN 'missing_key' END,
        CASE WHEN changed_at IS NULL THEN 'bad_time' END,
        CASE WHEN coalesce(tp_oper, '') NOT IN ('I', 'U', 'D') THEN 'bad_operation' END,
        CASE WHEN trim(espduracao, ' ') <> '' AND s.months IS NULL THEN 'bad_duration' END,
        CASE WHEN trim(espcampus, ' ') <> '' AND unit IS NULL THEN 'unmapped_campus' END
    ), '') AS reasons
    FROM specialities_timed s
)
SELECT
    change_id,
    espcod,
    if(reasons IS NULL, 'accepted', 'quarantined') AS verdict,
    reasons,
    4 * count(reasons) OVER () <= count(*) OVER () AS load_passed
FROM judged
