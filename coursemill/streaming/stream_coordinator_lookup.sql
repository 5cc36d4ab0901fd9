-- The latest row of every course, with the latest row of its coordinator.
SELECT curcod, corcod, cornomechefe, greatest(c.changed_at, n.changed_at) AS dt_oper
FROM courses_latest c LEFT JOIN coordinators_latest n USING (corcod)
