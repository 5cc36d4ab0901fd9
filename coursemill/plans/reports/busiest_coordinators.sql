-- The three coordinators with the most live specialities in each unit.
SELECT
    unit AS cd_unidade,
    (row_number() OVER (PARTITION BY unit ORDER BY count(*) DESC, corcod))::INTEGER AS place,
    corcod,
    cornomechefe,
    count(*) AS speciality_count
FROM specialities_live
JOIN courses_latest USING (curcod)
LEFT JOIN coordinators_latest USING (corcod)
WHERE unit IS NOT NULL AND corcod IS NOT NULL
GROUP BY unit, corcod, cornomechefe
QUALIFY place <= 3
