-- Per landed run: rows, copies, line keys, new and changed keys (DuckDB).
WITH keys AS (
    SELECT DISTINCT SalesOrderID, SalesOrderDetailID, batch_id FROM order_extract
), firsts AS (
    SELECT SalesOrderID, SalesOrderDetailID, min(batch_id) AS first_batch FROM keys GROUP BY 1, 2
), classified AS (
    SELECT k.batch_id, count(*) AS line_keys,
           count(*) FILTER (WHERE f.first_batch = k.batch_id) AS new_keys,
           count(*) FILTER (WHERE f.first_batch < k.batch_id) AS changed_keys
    FROM keys k JOIN firsts f USING (SalesOrderID, SalesOrderDetailID) GROUP BY 1
), runs AS (
    SELECT batch_id, count(*) AS rows, count(*) - count(DISTINCT extract_seq) AS copies,
           count(DISTINCT SalesOrderID) AS orders, min(ExtractedAt) AS extracted_at
    FROM order_extract GROUP BY 1
)
SELECT r.batch_id, r.rows, r.copies, c.line_keys, c.new_keys, c.changed_keys, r.orders, r.extracted_at
FROM runs r JOIN classified c USING (batch_id)
