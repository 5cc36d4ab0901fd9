-- All versions of the second source's five tables, joined row by row.
SELECT
    ecur_cd, tpof_cd, ecur_nm, ecur_tp_turno, tp_oper, tpcs_ds, tpof_ds,
    coalesce(c.changed_at, '-infinity') AS course_time,
    c.change_id AS course_change,
    coalesce(t.changed_at, '-infinity') AS type_time,
    t.change_id AS type_change,
    coalesce(o.changed_at, '-infinity') AS offer_time,
    o.change_id AS offer_change,
    greatest(c.changed_at, t.changed_at, m.changed_at, h.changed_at, o.changed_at) AS row_time,
    greatest(c.landed_at, t.landed_at, m.landed_at, h.landed_at, o.landed_at) AS known_at
FROM ed_courses_timed c
JOIN ed_course_types_timed t USING (tpcs_cd)
JOIN ed_modules_timed m USING (ecur_cd)
JOIN ed_history_timed h USING (modu_cd)
JOIN ed_offer_types_timed o USING (tpof_cd)
