-- Business sales fact: one row per business line (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT SalesOrderID, SalesOrderDetailID, CAST(OrderDate AS DATE) AS OrderDate, Status AS StatusID,
       ProductID, CustomerID, TerritoryID,
       CAST(round(SubTotal, 2) AS DOUBLE) AS SubTotal, CAST(round(TaxAmt, 2) AS DOUBLE) AS TaxAmt,
       CAST(round(Freight, 2) AS DOUBLE) AS Freight, CAST(round(TotalDue, 2) AS DOUBLE) AS TotalDue,
       CAST(round(CASE WHEN coalesce(ToCurrencyCode, 'USD') <> 'USD'
                       THEN CAST(TotalDue AS DECIMAL(24, 6)) * CAST(AverageRate AS DECIMAL(12, 4))
                       ELSE TotalDue END, 2) AS DOUBLE) AS TotalDueLocalCurrency
FROM lines WHERE PersonType IS DISTINCT FROM 'IN'
