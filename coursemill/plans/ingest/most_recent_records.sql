-- The latest whole record of each speciality.
SELECT
    espcod, change_id, espcampus, curcod, espdesc, espturno, espduracao, espduracaomaxima, esptipo,
    espcodmec, espdescexibicao, sgcontcodigoctb, sgcustcodigoctb, espmodalidade, sist_orig, tp_oper,
    changed_at, change_count
FROM specialities_latest
JOIN (SELECT espcod, count(DISTINCT change_id) AS change_count FROM specialities GROUP BY ALL)
    USING (espcod)
