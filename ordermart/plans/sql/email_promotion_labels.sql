-- Each customer's latest e-mail promotion code and its label (DuckDB).
WITH latest AS (
    SELECT CustomerID, arg_max_null(EmailPromotion, (batch_id, extract_seq)) AS EmailPromotion
    FROM order_extract GROUP BY CustomerID
)
SELECT CustomerID, EmailPromotion,
       CASE EmailPromotion
           WHEN 0 THEN 'Contact does not wish to receive e-mail promotions'
           WHEN 1 THEN 'Contact does wish to receive e-mail promotions from Example Cycles'
           WHEN 2 THEN 'Contact does wish to receive e-mail promotions from Example Cycles and selected partners'
           ELSE 'Unknown' END AS EmailPromotionDescription
FROM latest
