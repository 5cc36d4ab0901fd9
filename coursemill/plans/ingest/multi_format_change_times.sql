-- Each change's time under the first layout that fits it.
WITH attempts AS (
    SELECT *, [
        changed_at,
        CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(raw_time, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(raw_time, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(raw_time, '%d/%m/%Y %H:%M:%S') END,
        CASE WHEN regexp_full_match(raw_time, '\d\d/\d\d/\d{4}')
            THEN try_strptime(raw_time, '%m/%d/%Y') END
    ] AS parsed
    FROM (
        SELECT 'specialities' AS table_name, change_id, dt_atlz AS raw_time, changed_at
        FROM specialities_changes
        UNION ALL
        SELECT 'unit_mappings', change_id, dt_insr, changed_at FROM unit_mappings_changes
    )
)
SELECT
    table_name,
    change_id,
    raw_time,
    list_position([attempt IS NOT NULL FOR attempt IN parsed], true) AS format_no,
    list_any_value(parsed) AS changed_at
FROM attempts
