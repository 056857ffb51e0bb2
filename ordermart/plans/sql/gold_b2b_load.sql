-- Row counts of the business mart tables after a first load (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT 'Dim_SalesOrderDetail' AS table_name, count(*) AS row_count FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'Dim_Status', count(DISTINCT coalesce(CAST(Status AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'Dim_Product', count(DISTINCT coalesce(CAST(ProductID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'Dim_Customer', count(DISTINCT coalesce(CAST(CustomerID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'Dim_Territory', count(DISTINCT coalesce(CAST(TerritoryID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'Dim_Date', count(DISTINCT CAST(OrderDate AS DATE)) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'Fact_SalesB2B', count(*) FROM lines WHERE segment = 'B2B'
