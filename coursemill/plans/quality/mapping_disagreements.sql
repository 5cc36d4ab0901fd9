-- The standard codes in which a live speciality and its latest mapping differ.
SELECT * FROM (
    SELECT
        espcod,
        unnest(['turno', 'modalidade']) AS map_name,
        espcampus,
        unnest([s.standard_shift, s.standard_mode]) AS source_code,
        unnest([m.standard_shift, m.standard_mode]) AS sheet_code
    FROM specialities_live s
    JOIN unit_mappings_latest m ON m.cd_unidade = espcampus AND m.cd_especialidade = espcod
)
WHERE source_code <> sheet_code
