-- The two builds' rows, really produced and compared as multisets.
WITH counted AS (
    SELECT * EXCLUDE (is_full), count(*) FILTER (is_full) AS f, count(*) FILTER (NOT is_full) AS b
    FROM (
        SELECT true AS is_full, * EXCLUDE (tp_oper, dt_oper, id_execucao, dt_atlz, year, month, day)
        FROM course_dim_full_build
        UNION ALL
        SELECT false, * EXCLUDE (tp_oper, dt_oper, id_execucao) FROM course_dim_batch_build
    )
    GROUP BY ALL
)
SELECT
    cd_curso,
    sum(f)::BIGINT AS full_rows,
    sum(b)::BIGINT AS batch_rows,
    sum(greatest(f - b, 0))::BIGINT AS only_full,
    sum(greatest(b - f, 0))::BIGINT AS only_batch,
    CASE
        WHEN bool_and(f = b) THEN 'equal'
        WHEN bool_and(f > 0 AND b > 0) THEN 'copies_differ'
        ELSE 'values_differ'
    END AS verdict
FROM counted
GROUP BY cd_curso
