"""DuckDB reference queries that the tests use to verify the output of the Spark loads."""

from martwright.mart.sql import ON_TIME_MART_SQL

DELIVERED_MART_SQL = ON_TIME_MART_SQL

# Excludes created_at because it depends on when the job runs.
LOGGED_ROW_COUNTS_SQL = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE
            AS load_date
        FROM (
            SELECT file_date FROM cards
            UNION SELECT file_date FROM card_status
            UNION SELECT file_date FROM card_transactions
        )
    )
    SELECT 'debit_cards' AS datamart_name, load_date, count(card_num) AS total_rows
    FROM days LEFT JOIN ({ON_TIME_MART_SQL}) USING (load_date)
    GROUP BY load_date
"""

NAME_SERIES_SQL = """
    SELECT id, name, (file_date::TIMESTAMP - to_hours(id))::DATE AS dt
    FROM (SELECT DISTINCT file_date FROM cards),
         range(1000) AS ids (id),
         unnest(['Alice', 'Bob', 'Charlie', 'David', 'Eve']) AS names (name)
"""

MONTHLY_TRANSACTIONS_SQL = """
    SELECT (year(transaction_datetime) * 100 + month(transaction_datetime))::INT AS year_month,
           count(*) AS row_count, count(DISTINCT card_num) AS card_count,
           sum(amount)::DECIMAL(28, 2) AS total_amount,
           min(transaction_datetime) AS first_datetime, max(transaction_datetime) AS last_datetime
    FROM card_transactions
    GROUP BY year_month
"""

FIRST_SPEND_BY_THRESHOLD_SQL = """
    WITH first_rows AS (
        SELECT * FROM card_transactions
        WHERE load_date IS NOT NULL AND card_num IS NOT NULL
        QUALIFY transaction_datetime
            = min(transaction_datetime) OVER (PARTITION BY load_date, card_num)
    )
    SELECT threshold, load_date, count(*) AS card_count,
           count(*) FILTER (amount > threshold) AS cards_over
    FROM (SELECT load_date, card_num, max(amount) AS amount FROM first_rows GROUP BY ALL),
         unnest([100, 300, 450]) AS thresholds (threshold)
    GROUP BY threshold, load_date
"""

# Each load date keeps the rows of the latest run that emitted it. The first run to see a load
# date always emits it.
INCREMENTAL_MODELS_SQL = """
    WITH runs (run_no, run_date) AS (
        VALUES (1, DATE '2024-07-15'), (2, DATE '2024-08-01')
        UNION ALL SELECT 3, max(file_date) FROM card_transactions
    ), seen AS (
        SELECT run_no, load_date, card_num, count(*) AS transaction_count,
               sum(amount)::DECIMAL(28, 2) AS total_amount,
               min(transaction_datetime) AS first_datetime, run_date
        FROM runs JOIN card_transactions ON file_date <= run_date
        WHERE load_date IS NOT NULL AND card_num IS NOT NULL
        GROUP BY ALL
    ), offered AS (
        SELECT * FROM unnest(['first_load', 'lookback']) AS models (model), seen
        QUALIFY run_no = min(run_no) OVER (PARTITION BY load_date)
            OR model = 'lookback' AND load_date >= run_date - 3
    )
    SELECT * EXCLUDE (run_no) FROM offered
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model, load_date)
"""
