-- Payments, paying users and takings per country and currency.
-- Variables: source (a table of payments, such as the replica's SQL name).
SELECT
    country,
    currency,
    count(*) AS payment_count,
    count(DISTINCT user_id) AS user_count,
    sum(amount) AS total_amount
FROM IDENTIFIER(:source)
GROUP BY country, currency
