-- The changes that cannot follow the last valid operation of their key.
WITH sequenced AS (
    SELECT *, lag(CASE WHEN tp_oper IN ('I', 'U', 'D') THEN tp_oper END IGNORE NULLS) OVER (
        PARTITION BY table_name, natural_key ORDER BY changed_at, change_id
    ) AS previous_oper
    FROM (
        SELECT 'specialities' AS table_name, change_id, espcod AS natural_key, changed_at, tp_oper
        FROM specialities_changes
        UNION ALL
        SELECT 'ed_courses', change_id, ecur_cd, changed_at, tp_oper FROM ed_courses_changes
    )
    WHERE natural_key IS NOT NULL AND changed_at IS NOT NULL
)
SELECT *, CASE
    WHEN coalesce(tp_oper, '') NOT IN ('I', 'U', 'D') THEN 'unknown_operation'
    WHEN tp_oper IN ('U', 'D') AND previous_oper IS NULL THEN 'missing_insert'
    WHEN tp_oper = 'I' AND previous_oper IN ('I', 'U') THEN 'double_insert'
    WHEN tp_oper IN ('U', 'D') AND previous_oper = 'D' THEN 'after_delete'
END AS anomaly
FROM sequenced
WHERE anomaly IS NOT NULL
