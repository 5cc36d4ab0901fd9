-- The profile of both inputs and of the result. A row of nulls lists the columns of an empty one.
WITH cells AS (
    SELECT 'specialities' AS dataset, *
    FROM (
        SELECT true AS counted, espcod AS row_key, COLUMNS(*)::VARCHAR FROM specialities
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted, row_key))))
    UNION ALL
    SELECT 'unit_mappings', *
    FROM (
        SELECT true AS counted, md5(cd_unidade) || cd_especialidade AS row_key, COLUMNS(*)::VARCHAR
        FROM unit_mappings
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted, row_key))))
    UNION ALL
    SELECT 'result', *
    FROM (
        SELECT true AS counted, id_curso AS row_key, COLUMNS(*)::VARCHAR FROM course_dim_batch_build
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted, row_key))))
)
SELECT
    dataset,
    column_name,
    count(*) FILTER (counted) AS row_count,
    count(*) FILTER (counted AND cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(row_key) - count(DISTINCT row_key) AS surplus_key_rows
FROM cells
GROUP BY ALL
