-- Order book at each month end as known on that day (DuckDB).
WITH months AS (
    SELECT DISTINCT last_day(ExtractedAt) AS snapshot_date FROM order_extract
), known AS (
    SELECT snapshot_date, SalesOrderID, TotalDue,
           CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered' WHEN 4 THEN 'Rejected'
                       WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE 'Unknown' END AS StatusDescription
    FROM months JOIN order_extract ON ExtractedAt::date <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, SalesOrderID ORDER BY batch_id DESC, extract_seq DESC) = 1
), compared AS (
    SELECT *, lag(StatusDescription) OVER (PARTITION BY SalesOrderID ORDER BY snapshot_date) AS before FROM known
)
SELECT snapshot_date, StatusDescription, count(*) AS orders, sum(round(TotalDue, 2))::decimal(38, 2) AS total_due,
       count(*) FILTER (before IS DISTINCT FROM StatusDescription) AS entered
FROM compared GROUP BY ALL
