-- Order dates per segment with calendar parts (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), dates AS (
    SELECT DISTINCT CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment,
           CAST(OrderDate AS DATE) AS OrderDate FROM lines
)
SELECT segment, OrderDate, CAST(day(OrderDate) AS INTEGER) AS Day, CAST(month(OrderDate) AS INTEGER) AS Month,
       CAST(year(OrderDate) AS INTEGER) AS Year, strftime(OrderDate, '%b-%Y') AS mmmyyyy,
       strftime(OrderDate, '%Y%m') AS yyyymm
FROM dates
