-- Exchange gains between order and shipment per currency and month, from whole cents (DuckDB).
WITH orders AS (
    SELECT SalesOrderID, ToCurrencyCode, ShipDate::date AS day, round(TotalDue, 2)::decimal(38, 2) AS usd_ordered,
           round(TotalDue::decimal(19, 4) * AverageRate::decimal(12, 4), 2)::decimal(38, 2) AS local_due
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY batch_id DESC, extract_seq DESC) = 1
), valued AS (
    SELECT o.*, (r.AverageRate * 10000)::hugeint AS rate, (local_due * 100)::hugeint AS cents
    FROM orders o LEFT JOIN currency_rates r
      ON r.FromCurrencyCode = 'USD' AND r.ToCurrencyCode = o.ToCurrencyCode AND r.AverageRate > 0 AND r.CurrencyRateDate::date <= o.day
    WHERE o.day IS NOT NULL AND o.ToCurrencyCode <> 'USD'
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY r.CurrencyRateDate::date DESC NULLS LAST, r.CurrencyRateID DESC) = 1
), shipped AS (
    SELECT *, cents IS NOT NULL AND rate IS NOT NULL AS rated,
           (sign(cents) * ((abs(cents) * 20000 + rate) // (2 * rate)))::decimal(38, 0) * 0.01::decimal(2, 2) AS usd_shipped
    FROM valued
)
SELECT ToCurrencyCode, strftime(day, '%Y%m') AS yyyymm, count(*) AS orders, count(*) FILTER (NOT rated) AS unrated,
       coalesce(sum(local_due) FILTER (rated), 0)::decimal(38, 2) AS local_due,
       coalesce(sum(usd_ordered) FILTER (rated), 0)::decimal(38, 2) AS usd_ordered,
       coalesce(sum(usd_shipped) FILTER (rated), 0)::decimal(38, 2) AS usd_shipped,
       coalesce(sum(usd_shipped - usd_ordered) FILTER (rated), 0)::decimal(38, 2) AS gain
FROM shipped GROUP BY ALL
