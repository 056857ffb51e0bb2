-- Lines whose product attributes differ from the catalog, per product and column (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), diffs AS (
SELECT l.ProductID, 'ProductName' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.ProductName IS DISTINCT FROM p.ProductName
UNION ALL
SELECT l.ProductID, 'ProductNumber' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.ProductNumber IS DISTINCT FROM p.ProductNumber
UNION ALL
SELECT l.ProductID, 'MakeFlag' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.MakeFlag IS DISTINCT FROM p.MakeFlag
UNION ALL
SELECT l.ProductID, 'FinishedGoodsFlag' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.FinishedGoodsFlag IS DISTINCT FROM p.FinishedGoodsFlag
UNION ALL
SELECT l.ProductID, 'Color' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.Color IS DISTINCT FROM p.Color
UNION ALL
SELECT l.ProductID, 'Size' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.Size IS DISTINCT FROM p.Size
UNION ALL
SELECT l.ProductID, 'Weight' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.Weight IS DISTINCT FROM p.Weight
UNION ALL
SELECT l.ProductID, 'SizeUnitMeasureCode' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.SizeUnitMeasureCode IS DISTINCT FROM p.SizeUnitMeasureCode
UNION ALL
SELECT l.ProductID, 'WeightUnitMeasureCode' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.WeightUnitMeasureCode IS DISTINCT FROM p.WeightUnitMeasureCode
UNION ALL
SELECT l.ProductID, 'ListPrice' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.ListPrice IS DISTINCT FROM p.ListPrice
UNION ALL
SELECT l.ProductID, 'SellStartDate' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.SellStartDate IS DISTINCT FROM p.SellStartDate
UNION ALL
SELECT l.ProductID, 'SellEndDate' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.SellEndDate IS DISTINCT FROM p.SellEndDate
UNION ALL
SELECT l.ProductID, 'DiscontinuedDate' AS column_name FROM lines l JOIN products p USING (ProductID) WHERE l.DiscontinuedDate IS DISTINCT FROM p.DiscontinuedDate
)
SELECT ProductID, column_name, count(*) AS lines FROM diffs GROUP BY 1, 2
