-- Row counts of every table after a full refresh (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT 'bronze' AS table_name, count(*) AS row_count FROM lines
UNION ALL
SELECT 'silver_flat', count(*) FROM lines
UNION ALL
SELECT 'silver_b2c', count(*) FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'silver_b2b', count(*) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'b2c.Dim_SalesOrderDetail' AS table_name, count(*) AS row_count FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'b2c.Dim_Status', count(DISTINCT coalesce(CAST(Status AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'b2c.Dim_Product', count(DISTINCT coalesce(CAST(ProductID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'b2c.Dim_Customer', count(DISTINCT coalesce(CAST(CustomerID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'b2c.Dim_Territory', count(DISTINCT coalesce(CAST(TerritoryID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'b2c.Dim_Date', count(DISTINCT CAST(OrderDate AS DATE)) FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'b2c.Fact_SalesB2C', count(*) FROM lines WHERE segment = 'B2C'
UNION ALL
SELECT 'b2b.Dim_SalesOrderDetail' AS table_name, count(*) AS row_count FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'b2b.Dim_Status', count(DISTINCT coalesce(CAST(Status AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'b2b.Dim_Product', count(DISTINCT coalesce(CAST(ProductID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'b2b.Dim_Customer', count(DISTINCT coalesce(CAST(CustomerID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'b2b.Dim_Territory', count(DISTINCT coalesce(CAST(TerritoryID AS VARCHAR), '<null>')) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'b2b.Dim_Date', count(DISTINCT CAST(OrderDate AS DATE)) FROM lines WHERE segment = 'B2B'
UNION ALL
SELECT 'b2b.Fact_SalesB2B', count(*) FROM lines WHERE segment = 'B2B'
