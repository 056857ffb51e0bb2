-- Consumer and business revenue per year and the consumer share (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), yearly AS (
    SELECT CAST(year(OrderDate) AS INTEGER) AS Year,
           coalesce(CAST(sum(round(LineTotal, 2)) FILTER (WHERE segment = 'B2C') AS DECIMAL(38, 2)), 0) AS b2c_revenue,
           coalesce(CAST(sum(round(LineTotal, 2)) FILTER (WHERE segment = 'B2B') AS DECIMAL(38, 2)), 0) AS b2b_revenue
    FROM lines GROUP BY 1
)
SELECT Year, b2c_revenue, b2b_revenue,
       CASE WHEN b2c_revenue + b2b_revenue = 0 THEN NULL
            ELSE b2c_revenue::DOUBLE / (b2c_revenue + b2b_revenue)::DOUBLE END AS b2c_share
FROM yearly
