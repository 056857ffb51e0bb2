-- Order and line totals in local currency, rounded to cents from exact values (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT SalesOrderID, SalesOrderDetailID, coalesce(ToCurrencyCode, 'USD') AS LocalCurrency,
       CAST(round(TotalDue, 2) AS DECIMAL(38, 2)) AS TotalDue,
       CAST(round(LineTotal, 2) AS DECIMAL(38, 2)) AS LineTotal,
       CAST(round(CASE WHEN coalesce(ToCurrencyCode, 'USD') <> 'USD'
                       THEN CAST(TotalDue AS DECIMAL(24, 6)) * CAST(AverageRate AS DECIMAL(12, 4))
                       ELSE TotalDue END, 2) AS DECIMAL(38, 2)) AS TotalDueLocalCurrency,
       CAST(round(CASE WHEN coalesce(ToCurrencyCode, 'USD') <> 'USD'
                       THEN CAST(LineTotal AS DECIMAL(24, 6)) * CAST(AverageRate AS DECIMAL(12, 4))
                       ELSE LineTotal END, 2) AS DECIMAL(38, 2)) AS LineTotalLocalCurrency
FROM lines
