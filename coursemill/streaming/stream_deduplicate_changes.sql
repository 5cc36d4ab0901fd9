-- Every history change once.
SELECT change_id, modu_cd, tpof_cd, changed_at, landed_at::DATE AS landing_day
FROM ed_history_changes
