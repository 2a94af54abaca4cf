-- Purchases with their order value read as an amount.
SELECT *,
    CASE WHEN regexp_full_match(trim(order_value, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(trim(order_value, ' ') AS DECIMAL(28, 8)) END AS amount
FROM purchases
