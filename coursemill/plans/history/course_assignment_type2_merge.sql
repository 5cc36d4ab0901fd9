-- The runs of one coordinator per course, built from all rows at once.
WITH instants AS (
    SELECT * FROM courses_changes
    WHERE curcod IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY curcod, changed_at)
), turns AS (
    SELECT * FROM instants
    QUALIFY lag([corcod]) OVER (PARTITION BY curcod ORDER BY changed_at) IS DISTINCT FROM [corcod]
)
SELECT
    curcod,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY curcod ORDER BY changed_at) AS valid_to,
    corcod,
    valid_to IS NULL AS is_current
FROM turns
