-- The pairs that some module links.
SELECT
    ecur_cd,
    tpof_cd,
    min(greatest(m.landed_at, h.landed_at)) AS known_since,
    count(DISTINCT modu_cd) AS module_count
FROM ed_modules m JOIN ed_history h USING (modu_cd)
WHERE ecur_cd IS NOT NULL AND tpof_cd IS NOT NULL
GROUP BY ALL
