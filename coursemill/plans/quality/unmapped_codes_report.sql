-- The non-blank codes without an entry.
WITH uses(column_name, map_name, raw_code, landed_at) AS (
    SELECT 'espcampus', 'camcod', espcampus, landed_at FROM specialities
    UNION ALL SELECT 'espturno', 'turno', espturno, landed_at FROM specialities
    UNION ALL SELECT 'espmodalidade', 'modalidade', espmodalidade, landed_at FROM specialities
    UNION ALL SELECT 'ecur_tp_turno', 'turno', ecur_tp_turno, landed_at FROM ed_courses
    UNION ALL SELECT 'tpof_ds', 'modalidade', tpof_ds, landed_at FROM ed_offer_types
), unmapped AS (
    SELECT
        column_name, raw_code, map_name,
        count(*) AS row_count,
        min(landed_at)::DATE AS first_seen,
        max(landed_at)::DATE AS last_seen
    FROM uses ANTI JOIN code_maps USING (map_name, raw_code)
    WHERE trim(raw_code, ' ') <> ''
    GROUP BY ALL
)
SELECT *, (
    SELECT CASE WHEN count(DISTINCT std_code) = 1 THEN min(std_code) END
    FROM code_maps m
    WHERE m.map_name = u.map_name AND lower(trim(m.raw_code, ' ')) = lower(trim(u.raw_code, ' '))
) AS suggested_code
FROM unmapped u
