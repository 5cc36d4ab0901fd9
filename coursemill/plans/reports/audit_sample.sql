-- The five live specialities with the least keys in each unit.
SELECT
    espcod AS cd_curso,
    md5('2-' || espcod) AS id_curso,
    espdesc AS ds_curso,
    coalesce(unit, '-2') AS cd_unidade,
    greatest(count(*) OVER (PARTITION BY unit) / 5, 1) AS weight
FROM specialities_live
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY id_curso) <= 5
