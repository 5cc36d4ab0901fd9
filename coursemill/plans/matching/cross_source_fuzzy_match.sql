-- Each live course's closest live speciality, found by brute force.
WITH offered AS (
    SELECT spelled, folded_name, min(code) AS espcod
    FROM folded_names WHERE kind = 'speciality' GROUP BY ALL
)
SELECT DISTINCT ON (c.code)
    c.code AS ecur_cd,
    espcod,
    s.folded_name AS matched_name,
    levenshtein(c.spelled, s.spelled)::INTEGER AS edit_distance
FROM (SELECT * FROM folded_names WHERE kind = 'course') c
LEFT JOIN offered s ON CASE WHEN abs(length(c.spelled) - length(s.spelled)) <= 2
    THEN levenshtein(c.spelled, s.spelled) <= 2 END
ORDER BY edit_distance, espcod
