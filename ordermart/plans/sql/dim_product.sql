-- Products per segment from each product's first line, defaults filled (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), seg AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment FROM lines
)
SELECT segment, ProductID, ProductName, ProductNumber, coalesce(Color, 'N/A') AS Color, coalesce(Size, '0') AS Size,
       CAST(coalesce(Weight, 0) AS DOUBLE) AS Weight, coalesce(SizeUnitMeasureCode, 'N/A') AS SizeUnitMeasureCode,
       coalesce(WeightUnitMeasureCode, 'N/A') AS WeightUnitMeasureCode, CAST(round(ListPrice, 2) AS DOUBLE) AS ListPrice
FROM seg
QUALIFY row_number() OVER (PARTITION BY segment, ProductID ORDER BY OrderDate, SalesOrderID, SalesOrderDetailID) = 1
