-- The transitive closure of all close names, found by brute force.
WITH RECURSIVE people AS (
    SELECT code, spelled FROM folded_names WHERE kind = 'coordinator' AND folded_name <> 'a definir'
), links AS (
    SELECT a.code, b.code AS other FROM people a JOIN people b ON levenshtein(a.spelled, b.spelled) <= 2
), reach(corcod, code) AS (
    SELECT corcod, corcod FROM coordinators_latest
    UNION
    SELECT corcod, other FROM reach JOIN links USING (code)
)
SELECT corcod, cornomechefe, min(code) AS group_id, count(*) AS group_size
FROM reach JOIN coordinators_latest USING (corcod)
GROUP BY ALL
