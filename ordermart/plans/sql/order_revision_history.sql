-- Per order: runs that sent it, revisions and latest status (DuckDB).
SELECT SalesOrderID, count(DISTINCT batch_id) AS versions, min(batch_id) AS first_batch,
       max(batch_id) AS last_batch, min(RevisionNumber) AS min_revision, max(RevisionNumber) AS max_revision,
       arg_max_null(Status, (batch_id, extract_seq)) AS last_status, count(DISTINCT SalesOrderDetailID) AS lines
FROM order_extract GROUP BY 1
