-- Every speciality row joined to every version of its lookups.
SELECT
    md5(concat_ws('-', '2', espcod)) AS id_curso,
    espcod AS cd_curso,
    espdesc AS ds_curso,
    ds_especialidade_mkt AS ds_curso_mkt,
    espturno AS ds_turno,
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
    'I' AS tp_oper,
    changed_at AS dt_oper,
    0::BIGINT AS id_execucao,
    TIMESTAMP '2024-07-01 03:00:00' AS dt_atlz,
    2024 AS year,
    7 AS month,
    1 AS day
FROM specialities_timed s
LEFT JOIN unit_mappings_decoded m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
LEFT JOIN courses USING (curcod)
LEFT JOIN coordinators USING (corcod)
