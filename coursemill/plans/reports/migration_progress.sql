-- The live specialities of each unit, by the flag of their latest mapping.
SELECT
    coalesce(unit, '-2') AS unit_code,
    count(*) AS speciality_count,
    count(*) FILTER (flag = 1) AS migrate_count,
    count(*) FILTER (flag = 0) AS stay_count,
    count(m.change_id) FILTER (coalesce(flag, -1) NOT IN (0, 1)) AS unclear_count,
    count(*) FILTER (m.change_id IS NULL) AS unlisted_count,
    migrate_count / nullif(migrate_count + stay_count, 0) AS migrate_share
FROM specialities_live
LEFT JOIN unit_mappings_latest m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
GROUP BY unit_code
