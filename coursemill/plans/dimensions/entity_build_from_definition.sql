-- Each customer with its sector, its region and its latest order.
SELECT
    md5('9-' || c_custkey) AS customer_id,
    c_custkey::VARCHAR AS customer_code,
    nullif(trim(c_name, ' '), '') AS customer_name,
    CASE
        WHEN c_mktsegment IN ('AUTOMOBILE', 'MACHINERY') THEN 'INDUSTRY'
        WHEN c_mktsegment IN ('FURNITURE', 'HOUSEHOLD') THEN 'CONSUMER'
    END AS sector,
    r_name AS region_name,
    o_orderstatus AS last_status,
    o_orderdate AS dt_oper
FROM customer
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
LEFT JOIN orders ON o_custkey = c_custkey
QUALIFY 1 = row_number() OVER (
    PARTITION BY c_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC
)
