-- Customers by first-order month and how many order again k months later (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), months AS (
    SELECT DISTINCT CustomerID, date_trunc('month', OrderDate)::DATE AS m FROM lines
), firsts AS (
    SELECT CustomerID, min(m) AS cohort FROM months GROUP BY 1
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1
), active AS (
    SELECT f.cohort,
           CAST((year(m.m) - year(f.cohort)) * 12 + month(m.m) - month(f.cohort) AS INTEGER) AS k,
           count(*) AS active
    FROM months m JOIN firsts f USING (CustomerID) GROUP BY 1, 2
)
SELECT strftime(a.cohort, '%Y%m') AS cohort, a.k, a.active, s.cohort_size,
       a.active / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort)
