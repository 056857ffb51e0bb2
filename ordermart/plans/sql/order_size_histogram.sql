-- Orders per segment and number of lines (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), orders AS (
    SELECT SalesOrderID, arg_max(lines, (batch_id, extract_seq)) AS h, count(*) AS order_lines
    FROM lines GROUP BY SalesOrderID
), sized AS (
    SELECT h.segment AS segment, CAST(order_lines AS INTEGER) AS size, count(*) AS orders
    FROM orders GROUP BY 1, 2
)
SELECT segment, size, orders, orders / sum(orders) OVER (PARTITION BY segment) AS share FROM sized
