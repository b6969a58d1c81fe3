"""Reference DuckDB SQL for the mart and its checks, used by tests to verify the Spark jobs."""


def mart_sql(predicate: str = "true") -> str:
    """Return SQL that builds the mart from the extract rows matching ``predicate``."""
    return f"""
    WITH first_spend AS (
        SELECT load_date, card_num, amount
        FROM card_transactions
        WHERE ({predicate}) AND transaction_datetime IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY load_date, card_num ORDER BY transaction_datetime, amount DESC NULLS LAST
        ) = 1
    ), with_status AS MATERIALIZED (
        SELECT DISTINCT load_date, card_num, amount, card_num_md5, status
        FROM first_spend JOIN (FROM card_status WHERE {predicate}) USING (load_date, card_num)
    ), matches AS (
        SELECT DISTINCT load_date, card_num, amount, status, card_order_dt, url, cookie
        FROM with_status JOIN (FROM cards WHERE {predicate}) USING (load_date, card_num_md5)
    )
    SELECT card_order_dt, card_num, cookie, url,
           coalesce(amount > 300, false) AS transaction_level,
           coalesce(status = 'выдана', false) AS status_flag,
           load_date
    FROM matches
    """


MART_SQL = mart_sql()

ON_TIME_MART_SQL = mart_sql("file_date = load_date")

_FIRST_ROWS = """
    SELECT * FROM card_transactions
    WHERE load_date IS NOT NULL AND card_num IS NOT NULL AND transaction_datetime IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY load_date, card_num ORDER BY transaction_datetime) = 1
"""

_JOINED_ROWS = f"""
    WITH with_status AS MATERIALIZED (
        SELECT load_date, card_num, amount, transaction_datetime, status, card_num_md5
        FROM ({_FIRST_ROWS}) JOIN card_status USING (load_date, card_num)
    )
    SELECT * FROM cards LEFT JOIN with_status USING (load_date, card_num_md5)
    WHERE load_date IS NOT NULL
"""

KEY_UNIQUENESS_SQL = f"""
    SELECT load_date, count(*) AS total_rows,
           count(DISTINCT [card_num]) AS distinct_cards, count(card_num) AS matched_rows
    FROM ({_JOINED_ROWS})
    GROUP BY load_date
"""

UNMATCHED_ORDERS_SQL = f"""
    SELECT load_date, card_order_dt, url, cookie, card_num, transaction_datetime, status
    FROM ({_JOINED_ROWS})
    WHERE amount IS NULL
"""

FIRST_TRANSACTION_TIES_SQL = f"""
    SELECT load_date,
           row_number() OVER (PARTITION BY load_date ORDER BY count(*) DESC, card_num)::INT
               AS position,
           card_num, count(*) AS total_rows
    FROM ({_FIRST_ROWS})
    GROUP BY load_date, card_num
    QUALIFY position <= 20
"""

TRANSACTIONS_WITH_FIRST_TIME_SQL = """
    SELECT load_date, card_num, amount, transaction_datetime,
           min(transaction_datetime) OVER (PARTITION BY load_date, card_num) AS first_datetime,
           coalesce(transaction_datetime = first_datetime, false) AS is_first
    FROM card_transactions
    WHERE load_date IS NOT NULL AND card_num IS NOT NULL
"""

DROP_REASONS_SQL = """
    WITH spenders AS (
        SELECT load_date, card_num, count(*) AS all_rows, count(transaction_datetime) AS timed
        FROM card_transactions
        WHERE load_date IS NOT NULL AND card_num IS NOT NULL
        GROUP BY ALL
    ), known AS (
        SELECT DISTINCT load_date, card_num, true AS has_status FROM card_status
    ), ordered AS (
        SELECT DISTINCT load_date, card_num, true AS has_order
        FROM card_status SEMI JOIN cards USING (load_date, card_num_md5)
    )
    SELECT load_date,
           CASE WHEN timed = 0 THEN 'no_time'
                WHEN has_status IS NULL THEN 'no_status'
                WHEN has_order IS NULL THEN 'no_order'
                ELSE 'in_mart' END AS outcome,
           count(*) AS card_count, sum(all_rows)::BIGINT AS transaction_rows
    FROM spenders
    LEFT JOIN known USING (load_date, card_num)
    LEFT JOIN ordered USING (load_date, card_num)
    GROUP BY ALL
"""

RESTATEMENT_DIFF_SQL = f"""
    SELECT card_order_dt, card_num, cookie, url, transaction_level, status_flag, load_date,
           count(*) FILTER (published) AS published_copies,
           count(*) FILTER (NOT published) AS restated_copies
    FROM (
        SELECT *, true AS published FROM ({ON_TIME_MART_SQL})
        UNION ALL
        SELECT *, false FROM ({MART_SQL})
    )
    GROUP BY ALL
    HAVING published_copies != restated_copies
"""

MART_TOTALS_SQL = f"""
    SELECT CASE grouping(year_month, load_date) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END
               AS level,
           year_month, load_date, count(*) AS mart_rows, count(DISTINCT card_num) AS card_count,
           count(*) FILTER (status_flag) AS issued_rows,
           count(*) FILTER (transaction_level) AS high_rows
    FROM (SELECT *, (year(load_date) * 100 + month(load_date))::INT AS year_month FROM ({MART_SQL}))
    GROUP BY ROLLUP (year_month, load_date)
"""

LIFETIME_MART_SQL = """
    WITH first_order AS (
        SELECT card_num, card_order_dt, url, cookie
        FROM (SELECT DISTINCT card_num, card_num_md5 FROM card_status)
        JOIN cards USING (card_num_md5)
        QUALIFY row_number() OVER (
            PARTITION BY card_num
            ORDER BY card_order_dt NULLS LAST, url NULLS LAST, cookie NULLS LAST
        ) = 1
    ), first_spend AS (
        SELECT card_num, transaction_datetime AS first_datetime, amount AS first_amount,
               coalesce(amount > 300, false) AS transaction_level
        FROM card_transactions
        WHERE transaction_datetime IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY card_num ORDER BY transaction_datetime, amount DESC NULLS LAST
        ) = 1
    ), issue AS (
        SELECT card_num, coalesce(bool_or(status = 'выдана'), false) AS status_flag
        FROM card_status
        GROUP BY card_num
    )
    SELECT * FROM first_order JOIN first_spend USING (card_num) JOIN issue USING (card_num)
"""
