-- One row per unit that occurs, and always one for the sentinel.
SELECT
    coalesce(unit, '-2') AS cd_unidade,
    coalesce(md5('2-' || unit), '-2') AS id_unidade,
    string_agg(DISTINCT espcampus, ',' ORDER BY espcampus) AS campus_codes,
    count(DISTINCT espcod) AS speciality_count,
    max(changed_at) AS dt_oper
FROM (SELECT * FROM specialities_timed UNION ALL BY NAME SELECT NULL AS unit)
GROUP BY unit
