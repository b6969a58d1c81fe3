"""DuckDB reference queries that the tests use to verify the Spark card analytics jobs."""

_LANDING_PAGE_SQL = "regexp_extract(url, '^[^?#]*')"

_DEDUPLICATED_STATUSES_SQL = """
    SELECT card_num, max(status) AS status, status_datetime
    FROM card_status
    WHERE card_num IS NOT NULL AND status IS NOT NULL AND status_datetime IS NOT NULL
    GROUP BY card_num, status_datetime
"""

SETTLEMENT_CARD_TRACE_SQL = """
    WITH statuses AS (FROM card_status WHERE card_num = '0090417700352861')
    SELECT entity, load_date, file_date, event_time, status, amount, url, cookie
    FROM (
        SELECT *, 'card_status' AS entity, status_datetime AS event_time FROM statuses
        UNION ALL BY NAME
        SELECT *, 'card_transactions' AS entity, transaction_datetime AS event_time
        FROM card_transactions WHERE card_num = '0090417700352861'
        UNION ALL BY NAME
        SELECT *, 'cards' AS entity, card_order_dt AS event_time
        FROM cards SEMI JOIN statuses USING (card_num_md5)
    )
"""

COOKIE_GROUPS_SQL = """
    WITH RECURSIVE spokes AS (
        SELECT DISTINCT card_num_md5 AS a, min(card_num_md5) OVER (PARTITION BY cookie) AS b
        FROM cards
        WHERE cookie IS NOT NULL
    ), links AS (
        SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
    ), reached (card_num_md5, origin) AS (
        SELECT card_num_md5, card_num_md5 FROM cards WHERE card_num_md5 IS NOT NULL
        UNION
        SELECT b, origin FROM reached JOIN links ON a = card_num_md5 WHERE b > origin
    ), labelled AS (
        SELECT card_num_md5, min(origin) AS group_id FROM reached GROUP BY card_num_md5
    ), sizes AS (
        SELECT group_id, count(DISTINCT card_num_md5) AS group_cards,
               count(DISTINCT cookie) AS group_cookies
        FROM labelled JOIN cards USING (card_num_md5)
        GROUP BY group_id
    )
    SELECT * FROM labelled JOIN sizes USING (group_id)
"""

ORDER_FUNNEL_SQL = f"""
    WITH issued AS (FROM card_status WHERE status = 'выдана'),
    used AS (FROM issued SEMI JOIN card_transactions USING (card_num))
    SELECT page, count(*) AS ordered_cards,
           count(*) FILTER (card_num_md5 IN (SELECT card_num_md5 FROM card_status)) AS known_cards,
           count(*) FILTER (card_num_md5 IN (SELECT card_num_md5 FROM issued)) AS issued_cards,
           count(*) FILTER (card_num_md5 IN (SELECT card_num_md5 FROM used)) AS used_cards
    FROM (SELECT DISTINCT {_LANDING_PAGE_SQL} AS page, card_num_md5 FROM cards WHERE card_num_md5 IS NOT NULL)
    GROUP BY page
"""

ACTIVATION_LAGS_SQL = f"""
    WITH first_orders AS (
        SELECT {_LANDING_PAGE_SQL} AS page, card_num_md5, min(card_order_dt) AS ordered_at
        FROM cards
        GROUP BY ALL
    ), first_uses AS (
        SELECT card_num, min(transaction_datetime) AS used_at FROM card_transactions GROUP BY ALL
    ), lags AS (
        SELECT page, (epoch_us(min(used_at)) - epoch_us(ordered_at)) // 1000000 AS lag
        FROM first_orders JOIN card_status USING (card_num_md5) JOIN first_uses USING (card_num)
        GROUP BY page, card_num_md5, ordered_at
        HAVING min(used_at) >= ordered_at
    )
    SELECT page, count(*) AS card_count,
           list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_seconds,
           list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM lags
    GROUP BY page
"""

CURRENT_STATUSES_SQL = f"""
    SELECT * FROM ({_DEDUPLICATED_STATUSES_SQL})
    QUALIFY row_number() OVER (PARTITION BY card_num ORDER BY status_datetime DESC) = 1
"""

STATUS_PERIODS_SQL = f"""
    SELECT card_num, status_datetime AS valid_from,
           lead(status_datetime) OVER (PARTITION BY card_num ORDER BY status_datetime) AS valid_to,
           status
    FROM (
        FROM ({_DEDUPLICATED_STATUSES_SQL})
        QUALIFY status
            IS DISTINCT FROM lag(status) OVER (PARTITION BY card_num ORDER BY status_datetime)
    )
"""

STATUS_AS_OF_SQL = f"""
    SELECT t.card_num, amount, transaction_datetime, load_date, status, status_datetime,
           coalesce(status = 'выдана', false) AS status_flag
    FROM card_transactions t
    ASOF LEFT JOIN ({_DEDUPLICATED_STATUSES_SQL}) s
      ON t.card_num = s.card_num AND transaction_datetime >= status_datetime
"""

COHORT_RETENTION_SQL = """
    WITH weeks AS (
        SELECT DISTINCT card_num, date_trunc('week', transaction_datetime)::DATE AS week
        FROM card_transactions
        WHERE card_num IS NOT NULL AND transaction_datetime IS NOT NULL
    ), cohorts AS (
        SELECT card_num, min(week) AS cohort_week,
               count(*) OVER (PARTITION BY min(week)) AS cohort_cards
        FROM weeks
        GROUP BY card_num
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_number, count(*) AS active_cards,
           cohort_cards, active_cards / cohort_cards AS retention
    FROM weeks JOIN cohorts USING (card_num)
    GROUP BY cohort_week, week_number, cohort_cards
"""

ROLLING_SPEND_SQL = """
    WITH daily AS (
        SELECT card_num, transaction_datetime::DATE AS spend_date, count(*) AS day_count,
               sum(amount)::DECIMAL(28, 2) AS day_amount
        FROM (SELECT DISTINCT card_num, amount, transaction_datetime FROM card_transactions)
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY card_num, spend_date
    )
    SELECT *,
           sum(day_amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 2)
               AS week_amount,
           sum(day_amount) OVER by_day::DECIMAL(28, 2) AS running_amount
    FROM daily
    WINDOW by_day AS (PARTITION BY card_num ORDER BY spend_date)
"""
