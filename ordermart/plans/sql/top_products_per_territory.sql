-- Three best-selling products by revenue per territory (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), per_product AS (
    SELECT TerritoryID, ProductID, CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS revenue,
           sum(OrderQty)::BIGINT AS units
    FROM lines GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY TerritoryID ORDER BY revenue DESC, ProductID) AS INTEGER) AS rank
    FROM per_product
)
SELECT TerritoryID, rank, ProductID, revenue, units FROM ranked WHERE rank <= 3
