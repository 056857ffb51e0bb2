-- Units, revenue and orders per segment, product and year (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT segment, ProductID, CAST(year(OrderDate) AS INTEGER) AS Year, sum(OrderQty)::BIGINT AS units,
       CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS revenue, count(DISTINCT SalesOrderID) AS orders
FROM lines GROUP BY 1, 2, 3
