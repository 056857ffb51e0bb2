-- Rows of every table with personal data, and those of customers without an order in the last 730 days (DuckDB).
WITH lapsed AS (
    SELECT CustomerID FROM order_extract GROUP BY ALL
    HAVING max(OrderDate::date) < (SELECT max(OrderDate::date) FROM order_extract) - 730
), lines AS (
    SELECT *, PersonType IS NOT DISTINCT FROM 'IN' AS consumer FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID ORDER BY batch_id DESC, extract_seq DESC) = 1
), stored AS (
    SELECT 'landing' AS table_name, CustomerID FROM order_extract
    UNION ALL SELECT unnest(['bronze', 'silver_flat', CASE WHEN consumer THEN 'silver_b2c' ELSE 'silver_b2b' END]), CustomerID FROM lines
    UNION ALL SELECT DISTINCT CASE WHEN consumer THEN 'b2c' ELSE 'b2b' END || '.Dim_Customer', CustomerID FROM lines
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (CustomerID IN (FROM lapsed)) AS erased_rows FROM stored GROUP BY ALL
