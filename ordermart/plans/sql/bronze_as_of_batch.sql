-- Bronze as of the median run: latest version per line key among runs up to it (DuckDB).
WITH upto AS (
    SELECT * FROM order_extract
    WHERE batch_id <= (SELECT quantile_disc(batch_id, 0.5) FROM (SELECT DISTINCT batch_id FROM order_extract))
), lines AS (
    SELECT * FROM upto
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT SalesOrderID, SalesOrderDetailID, batch_id, extract_seq, ExtractedAt, RevisionNumber, Status,
       OrderQty, LineTotal
FROM lines
