WITH children AS (
    SELECT
        'specialities' AS child_table, 'unit_mappings' AS parent_table, [espcampus, espcod] AS code
    FROM specialities
    UNION ALL SELECT 'specialities', 'courses', [curcod] FROM specialities
    UNION ALL SELECT 'courses', 'coordinators', [corcod] FROM courses
    UNION ALL SELECT 'ed_courses', 'ed_course_types', [tpcs_cd] FROM ed_courses
    UNION ALL SELECT 'ed_modules', 'ed_courses', [ecur_cd] FROM ed_modules
    UNION ALL SELECT 'ed_history', 'ed_modules', [modu_cd] FROM ed_history
    UNION ALL SELECT 'ed_history', 'ed_offer_types', [tpof_cd] FROM ed_history
), parents AS (
    SELECT 'unit_mappings' AS parent_table, [cd_unidade, cd_especialidade] AS code
    FROM unit_mappings
    UNION SELECT 'courses', [curcod] FROM courses
    UNION SELECT 'coordinators', [corcod] FROM coordinators
    UNION SELECT 'ed_course_types', [tpcs_cd] FROM ed_course_types
    UNION SELECT 'ed_courses', [ecur_cd] FROM ed_courses
    UNION SELECT 'ed_modules', [modu_cd] FROM ed_modules
    UNION SELECT 'ed_offer_types', [tpof_cd] FROM ed_offer_types
), missed AS (
    SELECT child_table, parent_table, code, count(*) AS row_count
    FROM children ANTI JOIN parents USING (parent_table, code)
    WHERE len([part FOR part IN code IF trim(part, ' ') <> '']) = len(code)
    GROUP BY ALL
)
SELECT
    child_table,
    m.parent_table,
    m.code[1] AS key_1,
    coalesce(m.code[2], '') AS key_2,
    row_count,
    count(*) AS candidate_count,
    CASE WHEN count(*) = 1 THEN min(p.code[1]) END AS suggested_key_1,
    CASE WHEN count(*) = 1 THEN coalesce(min(p.code[2]), '') END AS suggested_key_2
FROM missed m
JOIN parents p
    ON p.parent_table = m.parent_table
    AND [ltrim(trim(part, ' '), '0') FOR part IN p.code IF trim(part, ' ') <> '']
        = [ltrim(trim(part, ' '), '0') FOR part IN m.code]
GROUP BY child_table, m.parent_table, m.code, row_count
