-- Customers whose lines moved between segments, and the facts left in the other mart (DuckDB).
WITH landing AS (
    SELECT *, false AS resent FROM order_extract UNION ALL BY NAME SELECT *, true AS resent FROM order_resends
), versions AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment FROM landing
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID, batch_id ORDER BY resent DESC, extract_seq DESC) = 1
), steps AS (
    SELECT *, lag(segment) OVER (PARTITION BY SalesOrderID, SalesOrderDetailID ORDER BY batch_id) AS before FROM versions
), lines AS (
    SELECT SalesOrderID, SalesOrderDetailID, arg_max(CustomerID, batch_id) AS CustomerID, arg_max(segment, batch_id) AS now,
           count(*) FILTER (before = 'B2C' AND segment = 'B2B') AS to_b2b, count(*) FILTER (before = 'B2B' AND segment = 'B2C') AS to_b2c,
           min(batch_id) FILTER (before <> segment) AS first_batch, max(batch_id) FILTER (before <> segment) AS last_batch,
           arg_min(LineTotal, batch_id) FILTER (segment = 'B2C') AS b2c_total, arg_min(LineTotal, batch_id) FILTER (segment = 'B2B') AS b2b_total
    FROM steps GROUP BY ALL HAVING first_batch IS NOT NULL
)
SELECT CustomerID, count(*) AS lines_in_both, sum(to_b2b)::bigint AS to_b2b, sum(to_b2c)::bigint AS to_b2c,
       min(first_batch) AS first_batch, max(last_batch) AS last_batch, count(*) FILTER (now = 'B2B') AS stale_b2c,
       count(*) FILTER (now = 'B2C') AS stale_b2b,
       sum(round(CASE now WHEN 'B2B' THEN b2c_total ELSE b2b_total END, 2))::decimal(38, 2) AS stale_revenue
FROM lines GROUP BY ALL
