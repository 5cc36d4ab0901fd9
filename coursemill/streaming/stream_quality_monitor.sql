-- The faulty rows per landing day.
WITH faults AS (
    SELECT
        landed_at::DATE AS landing_day,
        coalesce(trim(espcod, ' '), '') = '' AS missing_key,
        changed_at IS NULL AS bad_time,
        (trim(espcampus, ' ') <> '' AND unit IS NULL)
            OR (trim(espturno, ' ') <> '' AND standard_shift IS NULL)
            OR (trim(espmodalidade, ' ') <> '' AND standard_mode IS NULL) AS unmapped
    FROM specialities_timed
)
SELECT
    landing_day,
    count(*) AS row_count,
    count(*) FILTER (missing_key) AS missing_key_count,
    count(*) FILTER (bad_time) AS bad_time_count,
    count(*) FILTER (unmapped) AS unmapped_count,
    count(*) FILTER (missing_key OR bad_time OR unmapped) AS bad_row_count,
    4 * bad_row_count > row_count AS alert
FROM faults
GROUP BY landing_day
