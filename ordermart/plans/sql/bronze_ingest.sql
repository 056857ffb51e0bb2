-- The latest delivered version of every line key (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT SalesOrderID, SalesOrderDetailID, batch_id, extract_seq, ExtractedAt, RevisionNumber, Status,
       OrderQty, LineTotal
FROM lines
