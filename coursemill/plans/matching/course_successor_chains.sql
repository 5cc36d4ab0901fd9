-- Chains walked backwards from their ends; what is never reached leads into a cycle.
WITH RECURSIVE moves AS (
    SELECT espcod, curcod AS successor,
        lag(curcod) OVER (PARTITION BY espcod ORDER BY changed_at, change_id) AS origin
    FROM specialities_changes
    WHERE espcod IS NOT NULL AND trim(curcod, ' ') <> '' AND changed_at IS NOT NULL
), steps AS (
    SELECT DISTINCT ON (origin) origin AS curcod, successor
    FROM moves
    WHERE origin <> successor
    GROUP BY origin, successor
    ORDER BY count(DISTINCT espcod) DESC, successor
), ended(curcod, final_curcod, hops) AS (
    SELECT curcod, successor, 1 FROM steps WHERE successor NOT IN (SELECT curcod FROM steps)
    UNION ALL
    SELECT s.curcod, final_curcod, hops + 1 FROM steps s JOIN ended e ON e.curcod = s.successor
)
SELECT curcod, successor, final_curcod, hops, hops IS NULL AS reaches_cycle
FROM steps LEFT JOIN ended USING (curcod)
