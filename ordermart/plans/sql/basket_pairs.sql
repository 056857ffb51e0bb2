-- The hundred product pairs in the most orders, with support (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), items AS (
    SELECT DISTINCT SalesOrderID, ProductID FROM lines WHERE ProductID IS NOT NULL
), pairs AS (
    SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS orders
    FROM items a JOIN items b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
    GROUP BY 1, 2
)
SELECT product_a, product_b, orders,
       orders / (SELECT count(DISTINCT SalesOrderID) FROM items) AS support
FROM pairs ORDER BY orders DESC, product_a, product_b LIMIT 100
