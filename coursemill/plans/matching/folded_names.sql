-- The folded name of every current record. DuckDB counts edits in bytes, so `spelled` writes the
-- name with one byte per character, which works for up to 127 distinct characters.
WITH folded AS (
    SELECT * EXCLUDE (name), nullif(trim(regexp_replace(
        translate(lower(name), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), ' +', ' ', 'g'
    ), ' '), '') AS folded_name
    FROM (
        SELECT 'speciality' AS kind, espcod AS code, espcampus, espdesc AS name
        FROM specialities_live
        UNION ALL SELECT 'course', ecur_cd, NULL, ecur_nm FROM ed_courses_live
        UNION ALL SELECT 'coordinator', corcod, NULL, cornomechefe FROM coordinators_latest
    )
), alphabet AS (
    SELECT string_agg(letter, '' ORDER BY n) AS letters, string_agg(chr(n), '' ORDER BY n) AS bytes
    FROM (
        SELECT letter, (row_number() OVER ())::INTEGER AS n
        FROM (SELECT DISTINCT unnest(regexp_extract_all(folded_name, '(?s).')) AS letter FROM folded)
    )
)
SELECT *,
    translate(folded_name, (SELECT letters FROM alphabet), (SELECT bytes FROM alphabet)) AS spelled
FROM folded
