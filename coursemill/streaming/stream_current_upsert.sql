-- The latest change of every course of both sources.
SELECT
    id_sistema_origem, cd_curso, change_id, ds_curso,
    std_code AS ds_turno_padronizado,
    changed_at AS dt_oper,
    tp_oper IS NOT DISTINCT FROM 'D' AS is_deleted
FROM (
    SELECT 2::BIGINT, espcod, change_id, espdesc, espturno, changed_at, tp_oper
    FROM specialities_latest
    UNION ALL
    SELECT 3, ecur_cd, change_id, ecur_nm, ecur_tp_turno, changed_at, tp_oper
    FROM ed_courses_latest
) t(id_sistema_origem, cd_curso, change_id, ds_curso, shift, changed_at, tp_oper)
LEFT JOIN code_maps ON map_name = 'turno' AND raw_code = shift
