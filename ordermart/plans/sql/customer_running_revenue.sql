-- Each customer's orders in time order with cumulative revenue (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), orders AS (
    SELECT SalesOrderID, arg_max(lines, (batch_id, extract_seq)) AS h, count(*) AS order_lines
    FROM lines GROUP BY SalesOrderID
), revenue AS (
    SELECT SalesOrderID, CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS order_revenue
    FROM lines GROUP BY 1
)
SELECT o.SalesOrderID, o.h.CustomerID AS CustomerID, CAST(o.h.OrderDate AS DATE) AS OrderDate, r.order_revenue,
       CAST(row_number() OVER w AS INTEGER) AS order_no,
       CAST(sum(r.order_revenue) OVER w AS DECIMAL(38, 2)) AS running_revenue
FROM orders o JOIN revenue r USING (SalesOrderID)
WINDOW w AS (PARTITION BY o.h.CustomerID ORDER BY o.h.OrderDate, o.SalesOrderID
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
