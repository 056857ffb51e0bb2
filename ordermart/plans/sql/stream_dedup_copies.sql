-- One row per distinct extract_seq of the landing stream (DuckDB).
SELECT extract_seq, batch_id, SalesOrderID, SalesOrderDetailID, ExtractedAt, RevisionNumber, Status, OrderQty, LineTotal
FROM order_extract QUALIFY row_number() OVER (PARTITION BY extract_seq ORDER BY extract_seq) = 1
