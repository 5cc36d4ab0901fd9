-- Every insert with the mappings that landed around it.
SELECT s.change_id, m.change_id AS mapping_change_id, espcod, espcampus, ds_especialidade_mkt
FROM specialities_changes s
LEFT JOIN unit_mappings_changes m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
    AND m.landed_at BETWEEN s.landed_at - INTERVAL 6 HOUR AND s.landed_at + INTERVAL 48 HOUR
WHERE tp_oper = 'I'
