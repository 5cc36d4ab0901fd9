-- The entries that landed before the first row of their module.
SELECT
    h.change_id,
    modu_cd,
    tpof_cd,
    if(m.landed_at IS NULL, 'pending', 'released') AS outcome,
    ecur_cd,
    (epoch_us(m.landed_at) - epoch_us(h.landed_at)) // 1000000 AS waited_seconds
FROM ed_history_changes h
LEFT JOIN (SELECT DISTINCT ON (modu_cd) * FROM ed_modules ORDER BY landed_at, change_id) m
    USING (modu_cd)
WHERE modu_cd IS NOT NULL AND (m.landed_at IS NULL OR m.landed_at > h.landed_at)
