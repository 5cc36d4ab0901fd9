-- Each change with the last lookup rows that are not after it.
WITH assigned AS (
    SELECT DISTINCT ON (s.change_id) s.change_id, espcod, s.changed_at, corcod
    FROM specialities_changes s
    LEFT JOIN courses_changes c ON c.curcod = s.curcod AND c.changed_at <= s.changed_at
    ORDER BY c.changed_at DESC, c.change_id DESC
)
SELECT DISTINCT ON (a.change_id) a.*, cornomechefe
FROM assigned a
LEFT JOIN coordinators_changes n ON n.corcod = a.corcod AND n.changed_at <= a.changed_at
ORDER BY n.changed_at DESC, n.change_id DESC
