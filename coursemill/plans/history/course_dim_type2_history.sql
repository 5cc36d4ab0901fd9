-- One version for each change that follows nothing, a delete or another state.
WITH instants AS (
    SELECT *,
        tp_oper IS NOT DISTINCT FROM 'D' AS deleted,
        [espdesc, esptipo, unit, standard_shift, standard_mode] AS tracked
    FROM specialities_changes
    WHERE espcod IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY espcod, changed_at)
), turns AS (
    SELECT * FROM instants
    WINDOW log AS (PARTITION BY espcod ORDER BY changed_at)
    QUALIFY deleted OR lag(deleted) OVER log OR lag(tracked) OVER log IS DISTINCT FROM tracked
), closed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY espcod ORDER BY changed_at) AS valid_to FROM turns
)
SELECT
    espcod AS cd_curso,
    (row_number() OVER (PARTITION BY espcod ORDER BY changed_at))::INTEGER AS version_no,
    espdesc AS ds_curso,
    esptipo AS ds_tipo_curso,
    unit AS cd_unidade,
    standard_shift AS ds_turno_padronizado,
    standard_mode AS ds_modalidade_padronizado,
    changed_at AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current
FROM closed
WHERE NOT deleted
