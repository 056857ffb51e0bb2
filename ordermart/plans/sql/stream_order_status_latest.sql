-- Current status of every order from its latest row (DuckDB).
WITH latest AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT SalesOrderID, Status,
       CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                   WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled'
                   ELSE 'Unknown' END AS StatusDescription,
       CAST(ShipDate AS DATE) AS ShipDate, batch_id AS last_batch
FROM latest
