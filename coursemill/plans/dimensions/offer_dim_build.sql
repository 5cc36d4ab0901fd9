-- The latest joined row of each course and offer type.
SELECT
    md5('3-' || length(ecur_cd) || ':' || ecur_cd || '-' || tpof_cd) AS id_curso,
    ecur_cd AS cd_curso,
    ecur_nm AS ds_curso,
    NULL::VARCHAR AS ds_curso_mkt,
    ecur_tp_turno AS ds_turno,
    shift.std_code AS ds_turno_padronizado,
    tpof_ds AS ds_modalidade,
    delivery.std_code AS ds_modalidade_padronizado,
    NULL::DOUBLE AS qt_duracao_curso,
    NULL::DOUBLE AS qt_duracao_curso_semestre,
    NULL::BIGINT AS cd_curso_mec,
    tpcs_ds AS ds_tipo_curso,
    NULL::INTEGER AS fl_migrar,
    3::BIGINT AS id_sistema_origem,
    '-2' AS id_unidade,
    NULL::VARCHAR AS nr_centro_custo,
    NULL::VARCHAR AS cd_conta_curso,
    tp_oper,
    max(row_time) OVER (PARTITION BY ecur_cd, tpof_cd, course_change) AS dt_oper,
    tpof_cd AS cd_tipo_oferta
FROM offer_joined_rows
LEFT JOIN code_maps shift ON shift.map_name = 'turno' AND shift.raw_code = ecur_tp_turno
LEFT JOIN code_maps delivery ON delivery.map_name = 'modalidade' AND delivery.raw_code = tpof_ds
QUALIFY 1 = row_number() OVER (
    PARTITION BY ecur_cd, tpof_cd
    ORDER BY (course_time, course_change, type_time, type_change, offer_time, offer_change) DESC
)
