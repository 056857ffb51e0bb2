-- Sales of both marts by order year, territory group and product type (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), members AS (
    SELECT segment, year(OrderDate) AS "Year", SalesOrderID, SalesOrderDetailID, OrderQty, LineTotal, TotalDue,
           first_value("Group") OVER (PARTITION BY segment, TerritoryID
                                      ORDER BY OrderDate, SalesOrderID, SalesOrderDetailID) AS "Group",
           split_part(first_value(ProductNumber) OVER (PARTITION BY segment, ProductID
                                      ORDER BY OrderDate, SalesOrderID, SalesOrderDetailID), '-', 1) AS ProductType
    FROM lines
), orders AS (
    SELECT segment, "Year", "Group", ProductType, SalesOrderID, count(*) AS lines, sum(OrderQty) AS units,
           sum(round(LineTotal, 2)) AS revenue, round(arg_max(TotalDue, SalesOrderDetailID), 2) AS due
    FROM members GROUP BY ALL
)
SELECT segment, "Year"::int AS "Year", "Group", ProductType, sum(lines)::bigint AS lines, sum(units)::bigint AS units,
       sum(revenue)::decimal(38, 2) AS revenue, count(*) AS orders, sum(due)::decimal(38, 2) AS total_due
FROM orders GROUP BY ALL
