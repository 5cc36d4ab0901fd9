-- The live specialities with their latest lookups.
SELECT
    md5('2-' || espcod) AS id_curso,
    espcod AS cd_curso,
    espdesc AS ds_curso,
    ds_especialidade_mkt AS ds_curso_mkt,
    unit AS cd_unidade,
    s.standard_shift AS ds_turno_padronizado,
    s.standard_mode AS ds_modalidade_padronizado,
    cornomechefe AS ds_coordenador_curso,
    greatest(s.changed_at, m.changed_at) AS dt_oper
FROM specialities_live s
LEFT JOIN unit_mappings_latest m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
LEFT JOIN courses_latest USING (curcod)
LEFT JOIN coordinators_latest USING (corcod)
