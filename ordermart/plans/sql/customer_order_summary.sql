-- Orders, lines, revenue and order totals per customer (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), orders AS (
    SELECT SalesOrderID, arg_max(lines, (batch_id, extract_seq)) AS h, count(*) AS order_lines
    FROM lines GROUP BY SalesOrderID
), due AS (
    SELECT h.CustomerID AS CustomerID, CAST(sum(round(h.TotalDue, 2)) AS DECIMAL(38, 2)) AS total_due
    FROM orders GROUP BY 1
), per_line AS (
    SELECT CustomerID, count(DISTINCT SalesOrderID) AS orders, count(*) AS lines,
           CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS revenue,
           min(CAST(OrderDate AS DATE)) AS first_order, max(CAST(OrderDate AS DATE)) AS last_order
    FROM lines GROUP BY 1
)
SELECT p.CustomerID, orders, lines, revenue, total_due, first_order, last_order
FROM per_line p JOIN due d ON p.CustomerID IS NOT DISTINCT FROM d.CustomerID
