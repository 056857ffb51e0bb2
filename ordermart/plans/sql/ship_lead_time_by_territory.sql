-- Order-to-ship days per territory, each order counted once (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), orders AS (
    SELECT SalesOrderID, arg_max(lines, (batch_id, extract_seq)) AS h, count(*) AS order_lines
    FROM lines GROUP BY SalesOrderID
)
SELECT h.TerritoryID AS TerritoryID, count(*) AS orders, count(h.ShipDate) AS shipped,
       avg(date_diff('day', CAST(h.OrderDate AS DATE), CAST(h.ShipDate AS DATE)))::DOUBLE AS avg_days,
       max(date_diff('day', CAST(h.OrderDate AS DATE), CAST(h.ShipDate AS DATE)))::INTEGER AS max_days
FROM orders GROUP BY 1
