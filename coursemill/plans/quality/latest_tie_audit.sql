-- The joined rows that tie on the course's time, where their operation times differ.
SELECT
    ecur_cd,
    tpof_cd,
    count(*) AS tied_rows,
    min(row_time) AS earliest_dt_oper,
    max(row_time) AS latest_dt_oper
FROM (
    SELECT * FROM offer_joined_rows
    QUALIFY course_time = max(course_time) OVER (PARTITION BY ecur_cd, tpof_cd)
)
GROUP BY ALL
HAVING count(DISTINCT row_time) > 1
