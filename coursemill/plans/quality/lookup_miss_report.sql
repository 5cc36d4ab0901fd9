-- For each link, whether each child row's key is null, found or missed.
WITH links(link, child_table, parent_table) AS (
    VALUES
        (1, 'specialities', 'unit_mappings'), (2, 'specialities', 'courses'),
        (3, 'courses', 'coordinators'), (4, 'ed_courses', 'ed_course_types'),
        (5, 'ed_modules', 'ed_courses'), (6, 'ed_history', 'ed_modules'),
        (7, 'ed_history', 'ed_offer_types')
), children(link, code) AS (
    SELECT 1, md5(espcampus) || espcod FROM specialities
    UNION ALL SELECT 2, curcod FROM specialities
    UNION ALL SELECT 3, corcod FROM courses
    UNION ALL SELECT 4, tpcs_cd FROM ed_courses
    UNION ALL SELECT 5, ecur_cd FROM ed_modules
    UNION ALL SELECT 6, modu_cd FROM ed_history
    UNION ALL SELECT 7, tpof_cd FROM ed_history
), parents(link, code) AS (
    SELECT 1, md5(cd_unidade) || cd_especialidade FROM unit_mappings
    UNION SELECT 2, curcod FROM courses
    UNION SELECT 3, corcod FROM coordinators
    UNION SELECT 4, tpcs_cd FROM ed_course_types
    UNION SELECT 5, ecur_cd FROM ed_courses
    UNION SELECT 6, modu_cd FROM ed_modules
    UNION SELECT 7, tpof_cd FROM ed_offer_types
)
SELECT
    child_table,
    parent_table,
    count(c.link) AS child_rows,
    count(c.link) - count(c.code) AS null_key_rows,
    count(p.code) AS matched_rows,
    count(c.code) - count(p.code) AS missed_rows,
    count(DISTINCT c.code) - count(DISTINCT p.code) AS missed_keys
FROM links l
LEFT JOIN children c ON c.link = l.link
LEFT JOIN parents p ON p.link = c.link AND p.code = c.code
GROUP BY ALL
