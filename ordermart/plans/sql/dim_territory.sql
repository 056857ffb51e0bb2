-- Territories per segment from each territory's first line (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), seg AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment FROM lines
)
SELECT segment, TerritoryID, CountryRegionCode, "Group", coalesce(ToCurrencyCode, 'USD') AS LocalCurrency
FROM seg
QUALIFY row_number() OVER (PARTITION BY segment, TerritoryID ORDER BY OrderDate, SalesOrderID, SalesOrderDetailID) = 1
