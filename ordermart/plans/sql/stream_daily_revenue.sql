-- Revenue and lines per order day over the latest version of each line (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT CAST(OrderDate AS DATE) AS order_date, CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS revenue,
       count(*) AS lines
FROM lines GROUP BY 1
