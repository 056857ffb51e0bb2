-- Five products per customer by cosine similarity of buyers (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), bought AS (
    SELECT DISTINCT CustomerID, ProductID FROM lines
), buyers AS (
    SELECT ProductID, count(*) AS n FROM bought GROUP BY ALL
), alike AS (
    SELECT a.ProductID AS owned, b.ProductID, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
    FROM bought a JOIN bought b ON a.CustomerID = b.CustomerID AND a.ProductID <> b.ProductID
    JOIN buyers x ON x.ProductID = a.ProductID JOIN buyers y ON y.ProductID = b.ProductID
    GROUP BY ALL
), scores AS (
    SELECT CustomerID, alike.ProductID, round(sum(similarity), 6) AS score
    FROM bought JOIN alike ON bought.ProductID = alike.owned
    WHERE NOT EXISTS (SELECT 1 FROM bought own WHERE own.CustomerID = bought.CustomerID AND own.ProductID = alike.ProductID)
    GROUP BY ALL HAVING score > 0
)
SELECT CustomerID, (row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, ProductID))::int AS rank, ProductID, score
FROM scores QUALIFY rank <= 5
