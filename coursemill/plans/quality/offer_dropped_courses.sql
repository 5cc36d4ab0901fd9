-- The courses with a broken link, and the first one.
SELECT ecur_cd, ecur_nm, tp_oper, CASE
    WHEN NOT EXISTS (
        FROM ed_courses v JOIN ed_course_types USING (tpcs_cd) WHERE v.ecur_cd = c.ecur_cd
    ) THEN 'no_course_type'
    WHEN NOT EXISTS (FROM ed_modules m WHERE m.ecur_cd = c.ecur_cd) THEN 'no_module'
    WHEN NOT EXISTS (
        FROM ed_modules m JOIN ed_history USING (modu_cd) WHERE m.ecur_cd = c.ecur_cd
    ) THEN 'no_history'
    WHEN NOT EXISTS (
        FROM ed_modules m JOIN ed_history USING (modu_cd) JOIN ed_offer_types USING (tpof_cd)
        WHERE m.ecur_cd = c.ecur_cd
    ) THEN 'no_offer_type'
END AS reason
FROM ed_courses_latest c
WHERE reason IS NOT NULL
