-- The live specialities with a suspect duration.
SELECT *, CASE
    WHEN d.months <= 0 THEN 'not_positive'
    WHEN d.months > 3 * type_median THEN 'far_above_type'
    WHEN d.months > max_months THEN 'above_maximum'
END AS finding
FROM (
    SELECT
        espcod, esptipo, s.months, max_months,
        median(s.months) FILTER (s.months > 0) OVER (PARTITION BY esptipo) AS type_median
    FROM specialities_live s
) d
WHERE finding IS NOT NULL
