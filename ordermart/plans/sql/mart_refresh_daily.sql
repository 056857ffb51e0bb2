-- Both facts after one refresh per run: each line's earliest per-run version in each segment (DuckDB).
WITH per_run AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID, batch_id ORDER BY extract_seq DESC) = 1
), firsts AS (
    SELECT * FROM per_run
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID, segment ORDER BY batch_id) = 1
)
SELECT segment, SalesOrderID, SalesOrderDetailID, CAST(OrderDate AS DATE) AS OrderDate, Status AS StatusID,
       ProductID, CustomerID, TerritoryID,
       CAST(round(SubTotal, 2) AS DOUBLE) AS SubTotal, CAST(round(TaxAmt, 2) AS DOUBLE) AS TaxAmt,
       CAST(round(Freight, 2) AS DOUBLE) AS Freight, CAST(round(TotalDue, 2) AS DOUBLE) AS TotalDue,
       CAST(round(CASE WHEN coalesce(ToCurrencyCode, 'USD') <> 'USD'
                       THEN CAST(TotalDue AS DECIMAL(24, 6)) * CAST(AverageRate AS DECIMAL(12, 4))
                       ELSE TotalDue END, 2) AS DOUBLE) AS TotalDueLocalCurrency
FROM firsts
