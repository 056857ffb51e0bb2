-- Ordering and first-time customers per segment and month (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), firsts AS (
    SELECT segment, CustomerID, min(date_trunc('month', OrderDate)) AS m FROM lines GROUP BY 1, 2
), news AS (
    SELECT segment, m, count(*) AS new FROM firsts GROUP BY 1, 2
), active AS (
    SELECT segment, date_trunc('month', OrderDate) AS m, count(DISTINCT CustomerID) AS active
    FROM lines GROUP BY 1, 2
)
SELECT a.segment, strftime(a.m, '%Y%m') AS yyyymm, a.active, coalesce(n.new, 0)::BIGINT AS new
FROM active a LEFT JOIN news n ON a.segment = n.segment AND a.m = n.m
