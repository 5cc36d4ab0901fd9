-- A course's coordinator at every instant at which anything about it may have changed.
WITH instants AS (
    SELECT curcod, changed_at AS valid_from FROM courses_changes
    UNION
    SELECT curcod, n.changed_at FROM courses JOIN coordinators_changes n USING (corcod)
), assigned AS (
    SELECT DISTINCT ON (i.curcod, valid_from) i.curcod, valid_from, corcod
    FROM instants i
    JOIN courses_changes c ON c.curcod = i.curcod AND c.changed_at <= valid_from
    ORDER BY c.changed_at DESC, c.change_id DESC
), named AS (
    SELECT DISTINCT ON (curcod, valid_from) a.*, cornomechefe
    FROM assigned a
    LEFT JOIN coordinators_changes n ON n.corcod = a.corcod AND n.changed_at <= valid_from
    ORDER BY n.changed_at DESC, n.change_id DESC
), turns AS (
    SELECT * FROM named
    QUALIFY [corcod, cornomechefe]
        IS DISTINCT FROM lag([corcod, cornomechefe]) OVER (PARTITION BY curcod ORDER BY valid_from)
)
SELECT
    curcod,
    valid_from,
    lead(valid_from) OVER (PARTITION BY curcod ORDER BY valid_from) AS valid_to,
    corcod,
    cornomechefe
FROM turns
