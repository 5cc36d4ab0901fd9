-- Each change once, from execution 2 on the days that were published again.
SELECT
    change_id,
    md5(concat_ws('-', '2', espcod)) AS id_curso,
    espcod AS cd_curso,
    espdesc AS ds_curso,
    tp_oper,
    changed_at AS dt_oper,
    if(landed_at::DATE BETWEEN '2024-03-01' AND '2024-03-15', 2, 1)::BIGINT AS id_execucao,
    2::BIGINT AS id_sistema_origem,
    year(landed_at)::INTEGER AS year,
    month(landed_at)::INTEGER AS month,
    day(landed_at)::INTEGER AS day
FROM specialities_changes
