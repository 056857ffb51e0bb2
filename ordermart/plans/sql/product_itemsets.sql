-- Product sets of one to three items in at least 0.5% of orders (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), items AS (
    SELECT DISTINCT SalesOrderID, ProductID FROM lines WHERE ProductID IS NOT NULL
), n AS (
    SELECT count(DISTINCT SalesOrderID) * 0.005 AS threshold FROM items
), ones AS (
    SELECT [ProductID] AS items, 1 AS size, count(*) AS orders FROM items GROUP BY ProductID
    HAVING count(*) >= (SELECT threshold FROM n)
), twos AS (
    SELECT [a.ProductID, b.ProductID] AS items, 2 AS size, count(*) AS orders
    FROM items a JOIN items b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
    GROUP BY a.ProductID, b.ProductID HAVING count(*) >= (SELECT threshold FROM n)
), threes AS (
    SELECT [a.ProductID, b.ProductID, c.ProductID] AS items, 3 AS size, count(*) AS orders
    FROM items a JOIN items b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
    JOIN items c ON c.SalesOrderID = a.SalesOrderID AND b.ProductID < c.ProductID
    GROUP BY a.ProductID, b.ProductID, c.ProductID HAVING count(*) >= (SELECT threshold FROM n)
)
SELECT items, CAST(size AS INTEGER) AS size, orders FROM ones
UNION ALL SELECT items, CAST(size AS INTEGER), orders FROM twos
UNION ALL SELECT items, CAST(size AS INTEGER), orders FROM threes
