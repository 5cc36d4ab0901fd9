-- A full rebuild, compared with a full build from the rows that had landed earlier.
WITH builds AS (
    SELECT
        is_old,
        ecur_cd AS cd_curso,
        tpof_cd AS cd_tipo_oferta,
        {
            ds_curso: ecur_nm,
            ds_turno: ecur_tp_turno,
            ds_modalidade: tpof_ds,
            ds_tipo_curso: tpcs_ds,
            tp_oper: tp_oper,
            dt_oper: max(row_time) OVER (PARTITION BY is_old, ecur_cd, tpof_cd, course_change)
        } AS description
    FROM (
        SELECT false AS is_old, * FROM offer_joined_rows
        UNION ALL
        SELECT true, * FROM offer_joined_rows WHERE known_at < '2024-06-24'
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_old, ecur_cd, tpof_cd
        ORDER BY (course_time, course_change, type_time, type_change, offer_time, offer_change) DESC
    )
)
SELECT
    cd_curso,
    cd_tipo_oferta,
    unnest(fresh.description),
    CASE
        WHEN stale.is_old IS NULL THEN 'inserted'
        WHEN stale.description IS DISTINCT FROM fresh.description THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM (SELECT * FROM builds WHERE NOT is_old) fresh
LEFT JOIN (SELECT * FROM builds WHERE is_old) stale USING (cd_curso, cd_tipo_oferta)
