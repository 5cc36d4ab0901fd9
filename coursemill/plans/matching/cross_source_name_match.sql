-- Each live course with the live specialities of the same folded name.
SELECT
    c.code AS ecur_cd,
    c.folded_name,
    count(s.code) AS match_count,
    count(DISTINCT s.espcampus) AS campus_count,
    min(s.code) AS first_espcod
FROM folded_names c
LEFT JOIN folded_names s ON s.kind = 'speciality' AND s.folded_name = c.folded_name
WHERE c.kind = 'course'
GROUP BY ALL
