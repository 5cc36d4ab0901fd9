WITH numbers AS (
    SELECT 'specialities' AS table_name, change_id FROM specialities
    UNION ALL SELECT 'unit_mappings', change_id FROM unit_mappings
    UNION ALL SELECT 'courses', change_id FROM courses
    UNION ALL SELECT 'coordinators', change_id FROM coordinators
    UNION ALL SELECT 'ed_courses', change_id FROM ed_courses
    UNION ALL SELECT 'ed_modules', change_id FROM ed_modules
    UNION ALL SELECT 'ed_history', change_id FROM ed_history
    UNION ALL SELECT 'ed_offer_types', change_id FROM ed_offer_types
    UNION ALL SELECT 'ed_course_types', change_id FROM ed_course_types
    UNION ALL SELECT unnest([
        'specialities', 'unit_mappings', 'courses', 'coordinators', 'ed_courses', 'ed_modules',
        'ed_history', 'ed_offer_types', 'ed_course_types'
    ]), NULL
)
SELECT
    table_name,
    min(change_id) AS first_change_id,
    max(change_id) AS last_change_id,
    count(DISTINCT change_id) AS change_count,
    count(change_id) - change_count AS redelivered_rows,
    TRY_CAST(coalesce(last_change_id::HUGEINT - first_change_id + 1 - change_count, 0) AS BIGINT)
        AS missing_changes
FROM numbers
GROUP BY table_name
