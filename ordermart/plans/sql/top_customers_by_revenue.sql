-- Twenty customers with the highest revenue per segment (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), per_customer AS (
    SELECT segment, CustomerID, CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS revenue,
           count(DISTINCT SalesOrderID) AS orders
    FROM lines GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, CustomerID) AS INTEGER) AS rank
    FROM per_customer
)
SELECT segment, rank, CustomerID, revenue, orders FROM ranked WHERE rank <= 20
