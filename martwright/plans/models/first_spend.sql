-- Per load day, how many cards' first transaction was over a threshold.
-- Variables: source (a table of card transactions) and threshold.
WITH ranked AS (
    SELECT
        load_date,
        amount,
        row_number() OVER (
            PARTITION BY card_num, load_date
            ORDER BY transaction_datetime, amount DESC NULLS LAST
        ) AS position
    FROM IDENTIFIER(:source)
    WHERE load_date IS NOT NULL AND card_num IS NOT NULL AND transaction_datetime IS NOT NULL
)
SELECT
    :threshold AS threshold,
    load_date,
    count(*) AS card_count,
    count_if(amount > :threshold) AS cards_over
FROM ranked
WHERE position = 1
GROUP BY load_date
