-- Order numbers without one leading SO / PO (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT SalesOrderID, SalesOrderDetailID,
       CASE WHEN starts_with(SalesOrderNumber, 'SO') THEN substr(SalesOrderNumber, 3) ELSE SalesOrderNumber END
           AS SalesOrderNumber,
       CASE WHEN starts_with(PurchaseOrderNumber, 'PO') THEN substr(PurchaseOrderNumber, 3) ELSE PurchaseOrderNumber END
           AS PurchaseOrderNumber
FROM lines
