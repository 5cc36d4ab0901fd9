-- The differences between the live specialities then and now.
WITH earlier AS (
    SELECT DISTINCT ON (espcod) * FROM specialities_timed
    WHERE espcod IS NOT NULL AND landed_at < '2024-04-01'
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
), compared AS (
    SELECT
        espcod AS cd_curso,
        CASE WHEN o.change_id IS NULL THEN 'I' WHEN n.change_id IS NULL THEN 'D' ELSE 'U' END AS kind,
        if(kind = 'D', o.unit, n.unit) AS cd_unidade,
        if(kind = 'D', o.espdesc, n.espdesc) AS ds_curso,
        if(kind = 'D', o.standard_shift, n.standard_shift) AS ds_turno_padronizado,
        if(kind = 'D', o.months, n.months) AS qt_duracao_curso,
        CASE WHEN kind = 'U' THEN concat_ws(',',
            if(o.unit IS DISTINCT FROM n.unit, 'cd_unidade', NULL),
            if(o.espdesc IS DISTINCT FROM n.espdesc, 'ds_curso', NULL),
            if(o.standard_shift IS DISTINCT FROM n.standard_shift, 'ds_turno_padronizado', NULL),
            if(o.months IS DISTINCT FROM n.months, 'qt_duracao_curso', NULL)
        ) END AS changed_columns
    FROM (SELECT * FROM earlier WHERE tp_oper IS DISTINCT FROM 'D') o
    FULL JOIN specialities_live n USING (espcod)
)
SELECT * RENAME (kind AS tp_oper) FROM compared WHERE changed_columns IS DISTINCT FROM ''
