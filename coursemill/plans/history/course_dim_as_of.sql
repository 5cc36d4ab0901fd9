-- The latest visible record of each key in four tables, joined.
WITH s AS (
    SELECT DISTINCT ON (espcod) * FROM specialities_timed
    WHERE changed_at < '2024-04-01' AND landed_at < '2024-04-03'
    ORDER BY changed_at DESC, change_id DESC
), m AS (
    SELECT DISTINCT ON (cd_unidade, cd_especialidade) * FROM unit_mappings_timed
    WHERE changed_at < '2024-04-01' AND landed_at < '2024-04-03'
    ORDER BY changed_at DESC, change_id DESC
), c AS (
    SELECT DISTINCT ON (curcod) * FROM courses_timed
    WHERE changed_at < '2024-04-01' AND landed_at < '2024-04-03'
    ORDER BY changed_at DESC, change_id DESC
), n AS (
    SELECT DISTINCT ON (corcod) * FROM coordinators_timed
    WHERE changed_at < '2024-04-01' AND landed_at < '2024-04-03'
    ORDER BY changed_at DESC, change_id DESC
)
SELECT
    espcod AS cd_curso,
    espdesc AS ds_curso,
    unit AS cd_unidade,
    ds_especialidade_mkt AS ds_curso_mkt,
    cornomechefe AS ds_coordenador_curso,
    greatest(s.changed_at, m.changed_at) AS dt_oper
FROM s
LEFT JOIN m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
LEFT JOIN c USING (curcod)
LEFT JOIN n USING (corcod)
WHERE espcod IS NOT NULL AND tp_oper IS DISTINCT FROM 'D'
