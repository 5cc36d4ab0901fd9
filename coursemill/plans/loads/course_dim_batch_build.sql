-- Every speciality row joined to all its mappings and to its current coordinator.
SELECT
    md5(concat_ws('-', '2', espcod)) AS id_curso,
    espcod AS cd_curso,
    espdesc AS ds_curso,
    ds_especialidade_mkt AS ds_curso_mkt,
    CASE WHEN trim(espturno, ' ') <> '' THEN espturno END AS ds_turno,
    s.standard_shift AS ds_turno_padronizado,
    espmodalidade AS ds_modalidade,
    s.standard_mode AS ds_modalidade_padronizado,
    s.months AS qt_duracao_curso,
    ceil(s.months / 6) + 0 AS qt_duracao_curso_semestre,
    registry_no AS cd_curso_mec,
    esptipo AS ds_tipo_curso,
    flag AS fl_migrar,
    2::BIGINT AS id_sistema_origem,
    md5(concat_ws('-', '2', unit)) AS id_unidade,
    sgcustcodigoctb AS nr_centro_custo,
    sgcontcodigoctb AS cd_conta_curso,
    unit AS cd_unidade,
    cornomechefe AS ds_coordenador_curso,
    tp_oper,
    greatest(s.changed_at, m.changed_at) AS dt_oper,
    strftime(s.landed_at, '%Y%m')::BIGINT AS id_execucao
FROM specialities_timed s
LEFT JOIN unit_mappings_timed m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
LEFT JOIN courses_latest USING (curcod)
LEFT JOIN coordinators_latest USING (corcod)
