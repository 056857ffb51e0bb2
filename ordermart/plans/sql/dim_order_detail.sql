-- Quantity, price, discount and line total per segment line (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment,
       SalesOrderID, SalesOrderDetailID, OrderQty,
       CAST(round(UnitPrice, 2) AS DOUBLE) AS UnitPrice, CAST(round(UnitPriceDiscount, 2) AS DOUBLE) AS UnitPriceDiscount,
       CAST(round(LineTotal, 2) AS DOUBLE) AS LineTotal
FROM lines
