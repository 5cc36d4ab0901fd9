-- The live specialities by every subset of three codes.
SELECT
    grouping(unit, standard_shift, standard_mode)::INTEGER AS rolled_up,
    unit AS cd_unidade,
    standard_shift AS ds_turno_padronizado,
    standard_mode AS ds_modalidade_padronizado,
    count(*) AS speciality_count,
    count(DISTINCT curcod) AS course_count,
    avg(ceil(s.months / 6)) FILTER (s.months > 0) AS mean_semesters
FROM specialities_live s
GROUP BY CUBE (unit, standard_shift, standard_mode)
HAVING count(*) > 0
