-- Speciality rows with their standard codes and their numbers.
SELECT
    s.*,
    campus.std_code AS unit,
    shift.std_code AS standard_shift,
    delivery.std_code AS standard_mode,
    CASE WHEN regexp_full_match(espduracao, ' *[+-]?\d+(\.\d+)? *')
        THEN TRY_CAST(espduracao AS DOUBLE) END AS months,
    CASE WHEN regexp_full_match(espduracaomaxima, ' *[+-]?\d+(\.\d+)? *')
        THEN TRY_CAST(espduracaomaxima AS DOUBLE) END AS max_months,
    CASE WHEN regexp_full_match(espcodmec, ' *[+-]?\d+ *')
        THEN TRY_CAST(espcodmec AS BIGINT) END AS registry_no
FROM specialities s
LEFT JOIN code_maps campus ON campus.map_name = 'camcod' AND campus.raw_code = espcampus
LEFT JOIN code_maps shift ON shift.map_name = 'turno' AND shift.raw_code = espturno
LEFT JOIN code_maps delivery
    ON delivery.map_name = 'modalidade' AND delivery.raw_code = espmodalidade
