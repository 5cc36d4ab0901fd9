-- Rows of the mapping sheet with their standard codes and their flag as an integer.
SELECT
    m.*,
    shift.std_code AS standard_shift,
    delivery.std_code AS standard_mode,
    CASE WHEN regexp_full_match(fl_migrar, ' *[+-]?\d+ *')
        THEN TRY_CAST(fl_migrar AS INTEGER) END AS flag
FROM unit_mappings m
LEFT JOIN code_maps shift ON shift.map_name = 'turno' AND shift.raw_code = ds_turno
LEFT JOIN code_maps delivery
    ON delivery.map_name = 'modalidade' AND delivery.raw_code = ds_modalidade
