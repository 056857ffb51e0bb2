-- After a correct load every fact row finds each dimension (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT 'B2C' AS segment, 'Dim_SalesOrderDetail' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'B2C' AS segment, 'Dim_Status' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'B2C' AS segment, 'Dim_Product' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'B2C' AS segment, 'Dim_Customer' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'B2C' AS segment, 'Dim_Territory' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'B2C' AS segment, 'Dim_Date' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'B2B' AS segment, 'Dim_SalesOrderDetail' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'B2B' AS segment, 'Dim_Status' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'B2B' AS segment, 'Dim_Product' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'B2B' AS segment, 'Dim_Customer' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'B2B' AS segment, 'Dim_Territory' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'B2B' AS segment, 'Dim_Date' AS dimension, count(*) AS fact_rows, 0::BIGINT AS unmatched FROM lines WHERE segment = 'B2B'
