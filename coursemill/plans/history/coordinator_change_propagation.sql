-- The live specialities whose coordinator name then and now differ.
WITH assigned AS (
    SELECT DISTINCT ON (espcod) espcod, s.curcod, s.landed_at, corcod
    FROM specialities_live s
    LEFT JOIN courses_changes c ON c.curcod = s.curcod AND c.landed_at <= s.landed_at
    ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC
), published AS (
    SELECT DISTINCT ON (espcod) espcod AS cd_curso, curcod, cornomechefe AS published_name
    FROM assigned a
    LEFT JOIN coordinators_changes n ON n.corcod = a.corcod AND n.landed_at <= a.landed_at
    ORDER BY n.changed_at DESC NULLS LAST, n.change_id DESC
)
SELECT published.*, cornomechefe AS current_name
FROM published
LEFT JOIN courses_latest USING (curcod)
LEFT JOIN coordinators_latest USING (corcod)
WHERE published_name IS DISTINCT FROM cornomechefe
