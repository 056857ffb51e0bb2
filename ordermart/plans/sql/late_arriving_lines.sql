-- Lines first delivered more than seven days after their order date (DuckDB).
WITH firsts AS (
    SELECT SalesOrderID, SalesOrderDetailID,
           arg_min({'o': OrderDate, 'e': ExtractedAt}, (batch_id, -extract_seq)) AS f
    FROM order_extract GROUP BY 1, 2
), dated AS (
    SELECT SalesOrderID, SalesOrderDetailID, CAST(f.o AS DATE) AS order_date, CAST(f.e AS DATE) AS first_extracted
    FROM firsts
)
SELECT *, CAST(date_diff('day', order_date, first_extracted) AS INTEGER) AS lag_days FROM dated
WHERE date_diff('day', order_date, first_extracted) > 7
