-- Every speciality row with the latest row of each lookup.
SELECT
    s.change_id,
    espcod,
    ds_especialidade_mkt,
    corcod,
    cornomechefe,
    (
        SELECT count(DISTINCT u.change_id) FROM unit_mappings u
        WHERE u.cd_unidade = s.espcampus AND u.cd_especialidade = s.espcod
    ) AS mapping_candidates,
    c.change_id IS NOT NULL AS course_found,
    n.change_id IS NOT NULL AS coordinator_found
FROM specialities s
LEFT JOIN unit_mappings_latest m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
LEFT JOIN courses_latest c USING (curcod)
LEFT JOIN coordinators_latest n USING (corcod)
