-- Gross and discounted-away value per segment and product (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT segment, ProductID,
       CAST(round(sum(UnitPrice * OrderQty), 2) AS DECIMAL(38, 2)) AS gross,
       CAST(round(sum(UnitPrice * OrderQty * UnitPriceDiscount), 2) AS DECIMAL(38, 2)) AS discount,
       count(*) FILTER (WHERE UnitPriceDiscount > 0) AS discounted_lines
FROM lines GROUP BY 1, 2
