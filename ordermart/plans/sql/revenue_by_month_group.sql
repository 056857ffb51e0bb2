-- Consumer revenue per order month and territory group (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), consumer AS (
    SELECT * FROM lines WHERE PersonType = 'IN'
), territory AS (
    SELECT TerritoryID, "Group" FROM consumer
    QUALIFY row_number() OVER (PARTITION BY TerritoryID
                               ORDER BY OrderDate, SalesOrderID, SalesOrderDetailID) = 1
)
SELECT strftime(c.OrderDate, '%Y%m') AS yyyymm,
       t."Group" AS "Group",
       CAST(sum(round(c.LineTotal, 2)) AS DECIMAL(38, 2)) AS revenue,
       count(*) AS lines
FROM consumer c JOIN territory t ON c.TerritoryID IS NOT DISTINCT FROM t.TerritoryID
GROUP BY 1, 2
