-- Sessions, numbered by counting the long pauses before each change.
WITH paused AS (
    SELECT *, changed_at - lag(changed_at) OVER log > INTERVAL 30 MINUTE AS after_pause
    FROM specialities_changes
    WHERE espcod IS NOT NULL AND changed_at IS NOT NULL
    WINDOW log AS (PARTITION BY espcod ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER log AS session_no
    FROM paused
    WINDOW log AS (PARTITION BY espcod ORDER BY changed_at, change_id)
)
SELECT
    espcod,
    min(changed_at) AS started_at,
    max(changed_at) AS ended_at,
    count(*) AS change_count,
    last(change_id ORDER BY changed_at, change_id) AS last_change_id,
    last(tp_oper ORDER BY changed_at, change_id) AS last_oper
FROM numbered
GROUP BY espcod, session_no
