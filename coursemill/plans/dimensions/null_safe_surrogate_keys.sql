-- The safe and the published keys of each speciality and campus.
SELECT DISTINCT
    espcod,
    espcampus,
    unit AS cd_unidade,
    md5('2-' || espcod) AS id_curso,
    coalesce(md5('2-' || unit), '-2') AS id_unidade,
    coalesce(md5('2-' || espcod), md5('2')) AS legacy_id_curso,
    coalesce(md5('2-' || unit), md5('2')) AS legacy_id_unidade,
    espcod IS NULL OR unit IS NULL AS needs_rekey
FROM specialities_decoded
