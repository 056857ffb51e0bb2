-- Lines whose carried rate values differ from the published rate row (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), checked AS (
    SELECT l.SalesOrderID, l.SalesOrderDetailID, l.CurrencyRateID,
           CASE WHEN r.CurrencyRateID IS NULL THEN ['missing'] ELSE list_filter([CASE WHEN l.AverageRate IS NULL OR l.AverageRate <> r.AverageRate THEN 'AverageRate' END, CASE WHEN l.CurrencyRateDate IS NULL OR l.CurrencyRateDate <> r.CurrencyRateDate THEN 'CurrencyRateDate' END, CASE WHEN l.EndOfDayRate IS NULL OR l.EndOfDayRate <> r.EndOfDayRate THEN 'EndOfDayRate' END, CASE WHEN l.FromCurrencyCode IS NULL OR l.FromCurrencyCode <> r.FromCurrencyCode THEN 'FromCurrencyCode' END, CASE WHEN l.ToCurrencyCode IS NULL OR l.ToCurrencyCode <> r.ToCurrencyCode THEN 'ToCurrencyCode' END], lambda x: x IS NOT NULL) END AS mismatched
    FROM lines l LEFT JOIN currency_rates r ON l.CurrencyRateID = r.CurrencyRateID
    WHERE l.CurrencyRateID IS NOT NULL
)
SELECT * FROM checked WHERE len(mismatched) > 0
