-- The full build's joins, really run, with the rows counted after each.
WITH mapped AS (
    SELECT espcod, curcod
    FROM specialities
    LEFT JOIN unit_mappings ON cd_unidade = espcampus AND cd_especialidade = espcod
), assigned AS (
    SELECT espcod, corcod FROM mapped LEFT JOIN courses USING (curcod)
)
SELECT
    espcod,
    count(*) FILTER (joins = 0) AS rows_in,
    count(*) FILTER (joins = 1) AS rows_after_mapping,
    count(*) FILTER (joins = 2) AS rows_after_course,
    count(*) FILTER (joins = 3) AS rows_out
FROM (
    SELECT espcod, 0 AS joins FROM specialities
    UNION ALL SELECT espcod, 1 FROM mapped
    UNION ALL SELECT espcod, 2 FROM assigned
    UNION ALL SELECT espcod, 3 FROM assigned LEFT JOIN coordinators USING (corcod)
)
GROUP BY espcod
HAVING rows_out > rows_in
