-- The commonest name and type among the live specialities of each registry number.
WITH members AS (
    SELECT
        registry_no,
        nullif(trim(espdesc, ' '), '') AS title,
        nullif(trim(esptipo, ' '), '') AS kind,
        count(*) OVER (PARTITION BY registry_no, title) AS title_votes,
        count(*) OVER (PARTITION BY registry_no, kind) AS kind_votes
    FROM specialities_live
    WHERE registry_no > 0
)
SELECT
    registry_no AS cd_curso_mec,
    count(*) AS speciality_count,
    any_value(title ORDER BY title_votes DESC, title) AS ds_curso,
    any_value(kind ORDER BY kind_votes DESC, kind) AS ds_tipo_curso,
    count(DISTINCT title) AS name_variants
FROM members
GROUP BY ALL
