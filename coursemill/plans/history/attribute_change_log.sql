-- Each attribute's value next to its value in the change before.
SELECT change_id, column_name, espcod, changed_at, lag(new_value) OVER log AS old_value, new_value
FROM specialities_changes UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
    espcampus, curcod, espdesc, espturno, espmodalidade, espduracao, esptipo, espcodmec,
    sgcontcodigoctb, sgcustcodigoctb
))
WHERE espcod IS NOT NULL AND changed_at IS NOT NULL AND tp_oper IS DISTINCT FROM 'D'
WINDOW log AS (PARTITION BY espcod, column_name ORDER BY changed_at, change_id)
QUALIFY row_number() OVER log > 1 AND old_value IS DISTINCT FROM new_value
