-- Header amounts per segment and month, once per order (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), orders AS (
    SELECT SalesOrderID, arg_max(lines, (batch_id, extract_seq)) AS h, count(*) AS order_lines
    FROM lines GROUP BY SalesOrderID
)
SELECT h.segment AS segment, strftime(h.OrderDate, '%Y%m') AS yyyymm, count(*) AS orders,
       sum(order_lines)::BIGINT AS lines,
       CAST(sum(round(h.SubTotal, 2)) AS DECIMAL(38, 2)) AS SubTotal,
       CAST(sum(round(h.TaxAmt, 2)) AS DECIMAL(38, 2)) AS TaxAmt,
       CAST(sum(round(h.Freight, 2)) AS DECIMAL(38, 2)) AS Freight,
       CAST(sum(round(h.TotalDue, 2)) AS DECIMAL(38, 2)) AS TotalDue
FROM orders GROUP BY 1, 2
