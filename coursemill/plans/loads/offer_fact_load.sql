WITH owned AS (
    SELECT h.change_id, m.ecur_cd, h.tpof_cd, h.modu_cd, h.changed_at
    FROM ed_history_changes h
    LEFT JOIN ed_modules_changes m ON m.modu_cd = h.modu_cd AND m.changed_at <= h.changed_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY h.change_id ORDER BY m.changed_at DESC, m.change_id DESC
    )
)
SELECT
    o.change_id,
    coalesce(d.id_curso, '-2') AS id_curso,
    o.ecur_cd AS cd_curso,
    o.tpof_cd AS cd_tipo_oferta,
    o.modu_cd,
    o.changed_at AS taken_at,
    CASE
        WHEN o.changed_at IS NULL THEN 'no_time'
        WHEN o.ecur_cd IS NULL THEN 'no_course'
        WHEN d.id_curso IS NULL THEN 'not_in_dimension'
        ELSE 'resolved'
    END AS key_status
FROM owned o
LEFT JOIN offer_dim_build d ON d.cd_curso = o.ecur_cd AND d.cd_tipo_oferta = o.tpof_cd
