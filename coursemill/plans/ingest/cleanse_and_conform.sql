-- Each change with cleansed, typed values, and the columns that did not convert.
WITH cleansed AS (
    SELECT *, CASE
        WHEN regexp_full_match(dt_atlz, ' *\d\d/\d\d/\d{4} \d\d:\d\d:\d\d(\.\d{1,3})? *')
        THEN try_strptime(trim(dt_atlz, ' '), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S.%f'])
    END AS dt_oper
    FROM specialities_changes
)
SELECT
    change_id,
    nullif(trim(espcod, ' '), '') AS cd_curso,
    nullif(trim(espdesc, ' '), '') AS ds_curso,
    nullif(trim(espturno, ' '), '') AS ds_turno,
    nullif(trim(esptipo, ' '), '') AS ds_tipo_curso,
    c.months AS qt_duracao_curso,
    registry_no AS cd_curso_mec,
    NULL::INTEGER AS fl_migrar,
    dt_oper,
    nullif(concat_ws(',',
        CASE WHEN trim(espcodmec, ' ') <> '' AND registry_no IS NULL THEN 'cd_curso_mec' END,
        CASE WHEN trim(dt_atlz, ' ') <> '' AND dt_oper IS NULL THEN 'dt_oper' END,
        CASE WHEN trim(espduracao, ' ') <> '' AND c.months IS NULL THEN 'qt_duracao_curso' END
    ), '') AS lost_columns
FROM cleansed c
