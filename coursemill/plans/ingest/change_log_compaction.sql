-- All changes but the updates that repeat the insert or update before them.
WITH sequenced AS (
    SELECT change_id, espcod, tp_oper, changed_at, [
        espcampus, curcod, espdesc, espturno, espduracao, espduracaomaxima, esptipo, espcodmec,
        espdescexibicao, sgcontcodigoctb, sgcustcodigoctb, espmodalidade, sist_orig
    ] AS contents
    FROM specialities_changes
    WHERE espcod IS NOT NULL AND changed_at IS NOT NULL
), idle AS (
    SELECT change_id
    FROM sequenced
    WINDOW log AS (PARTITION BY espcod ORDER BY changed_at, change_id)
    QUALIFY tp_oper = 'U'
        AND lag(tp_oper) OVER log IN ('I', 'U')
        AND lag(contents) OVER log IS NOT DISTINCT FROM contents
)
SELECT change_id, espcod, tp_oper, dt_atlz
FROM specialities_changes ANTI JOIN idle USING (change_id)
