SELECT
    m.cd_unidade,
    m.cd_especialidade,
    m.flag AS fl_migrar,
    m.changed_at AS mapped_at,
    CASE
        WHEN s.espcod IS NULL THEN 'unknown_speciality'
        WHEN s.tp_oper = 'D' THEN 'deleted'
        WHEN s.espcampus IS DISTINCT FROM m.cd_unidade THEN 'other_campus'
    END AS reason,
    CASE WHEN s.tp_oper IS DISTINCT FROM 'D' THEN s.espcampus END AS current_campus
FROM unit_mappings_latest m
LEFT JOIN specialities_latest s ON s.espcod = m.cd_especialidade
WHERE reason IS NOT NULL
