-- The history entries per course and offer type.
SELECT
    ecur_cd,
    tpof_cd,
    tpof_ds,
    count(*) AS entry_count,
    count(DISTINCT modu_cd) AS module_count,
    min(h.changed_at) AS first_entry,
    max(h.changed_at) AS last_entry,
    count(*) / sum(count(*)) OVER (PARTITION BY ecur_cd) AS course_share
FROM ed_history_changes h
JOIN ed_modules_latest USING (modu_cd)
LEFT JOIN ed_offer_types_latest USING (tpof_cd)
WHERE ecur_cd IS NOT NULL AND tpof_cd IS NOT NULL
GROUP BY ecur_cd, tpof_cd, tpof_ds
