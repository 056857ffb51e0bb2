-- Recency, frequency and monetary value per customer with NTILE(5) scores (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), per_customer AS (
    SELECT CustomerID,
           CAST(date_diff('day', max(CAST(OrderDate AS DATE)),
                          (SELECT max(CAST(OrderDate AS DATE)) FROM lines)) AS INTEGER) AS recency_days,
           count(DISTINCT SalesOrderID) AS frequency,
           CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS monetary
    FROM lines GROUP BY 1
)
SELECT CustomerID, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, CustomerID) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, CustomerID) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, CustomerID) AS INTEGER) AS m_score
FROM per_customer
