-- The lookup keys with more than one row.
SELECT
    table_name, key_1, key_2,
    count(*) AS row_count,
    count(DISTINCT change_id) AS change_count,
    count(DISTINCT offered) AS value_count
FROM (
    SELECT
        'unit_mappings' AS table_name, cd_unidade AS key_1, cd_especialidade AS key_2, change_id,
        [ds_especialidade_mkt, fl_migrar] AS offered
    FROM unit_mappings
    UNION ALL SELECT 'courses', curcod, '', change_id, [corcod] FROM courses
    UNION ALL SELECT 'coordinators', corcod, '', change_id, [cornomechefe] FROM coordinators
    UNION ALL SELECT 'ed_modules', modu_cd, '', change_id, [ecur_cd] FROM ed_modules
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
