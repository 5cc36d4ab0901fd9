-- Each change's standard codes, with the defaults for missing and for unknown codes.
WITH cleansed AS (
    SELECT DISTINCT
        change_id,
        espcod,
        nullif(trim(espturno, ' '), '') AS shift,
        nullif(trim(espmodalidade, ' '), '') AS delivery,
        nullif(trim(espcampus, ' '), '') AS campus
    FROM specialities
)
SELECT
    change_id,
    espcod,
    coalesce(s.std_code, if(shift IS NULL, NULL, 'NAO MAPEADO')) AS ds_turno_padronizado,
    coalesce(d.std_code, if(delivery IS NULL, NULL, 'NAO MAPEADO')) AS ds_modalidade_padronizado,
    coalesce(c.std_code, if(campus IS NULL, NULL, 'NAO MAPEADO')) AS cd_unidade
FROM cleansed
LEFT JOIN code_maps s ON s.map_name = 'turno' AND s.raw_code IS NOT DISTINCT FROM shift
LEFT JOIN code_maps d ON d.map_name = 'modalidade' AND d.raw_code IS NOT DISTINCT FROM delivery
LEFT JOIN code_maps c ON c.map_name = 'camcod' AND c.raw_code IS NOT DISTINCT FROM campus
