"""DuckDB reference queries that the tests use to verify the Spark payment jobs."""

from martwright.functions.sql import money_sql, time_sql
from martwright.payments.feed import FEED_FIELDS
from martwright.schemas import PAYMENTS_SCHEMA

PAYMENT_COLUMNS = ", ".join(PAYMENTS_SCHEMA.names)


def _amount_sql(record_col: str) -> str:
    return money_sql(
        f"({record_col} ->> 'amount')", f"json_type({record_col}, 'amount') = 'DOUBLE'"
    )


def _payment_sql(record_col: str, fields: tuple[str, ...]) -> str:
    exprs = {
        c: f"({record_col} ->> '{f}')"
        for c, f in zip(PAYMENTS_SCHEMA.names, fields, strict=True)
    }
    exprs["payment_ts"] = time_sql(exprs["payment_ts"], fraction=True)
    exprs["amount"] = _amount_sql(record_col)
    return ", ".join(f"{expr} AS {column}" for column, expr in exprs.items())


_PARSED_FEED = f"""
    SELECT arrival_seq, received_at, {_payment_sql("record", FEED_FIELDS)},
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN transaction_id IS NULL THEN 'null_key'
                WHEN list_max([length(text) FOR text IN (record ->> {list(FEED_FIELDS)})]) > 255
                    THEN 'too_long'
                WHEN (record ->> 'timestamp') IS NOT NULL AND payment_ts IS NULL
                    THEN 'bad_timestamp'
                WHEN (record ->> 'amount') IS NOT NULL AND amount IS NULL THEN 'bad_amount'
           END AS fault
    FROM (SELECT *, try_cast(payload AS JSON) AS record FROM payment_feed)
"""

FIRST_VALID_RECORDS_SQL = f"""
    SELECT {PAYMENT_COLUMNS}, arrival_seq
    FROM ({_PARSED_FEED})
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq) = 1
"""

LOADED_STAGING_TABLE_SQL = f"""
    SELECT * FROM payments
    UNION ALL
    SELECT {PAYMENT_COLUMNS}
    FROM ({FIRST_VALID_RECORDS_SQL}) ANTI JOIN payments USING (transaction_id)
"""

REJECTED_RECORDS_SQL = f"""
    SELECT arrival_seq, transaction_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN transaction_id IN (SELECT transaction_id FROM payments) THEN 'already_staged'
                WHEN arrival_seq > min(arrival_seq) OVER (PARTITION BY transaction_id, fault)
                    THEN 'repeated_key'
           END AS reason
    FROM ({_PARSED_FEED})
    QUALIFY reason IS NOT NULL
"""

AMOUNT_CONFLICTS_SQL = f"""
    SELECT transaction_id, count(*) AS versions,
           first(amount ORDER BY arrival_seq NULLS FIRST) AS kept_amount,
           min(amount) AS min_amount, max(amount) AS max_amount
    FROM (
        SELECT transaction_id, amount, NULL AS arrival_seq FROM payments
        UNION ALL
        SELECT transaction_id, amount, arrival_seq FROM ({_PARSED_FEED}) WHERE fault IS NULL
    )
    GROUP BY transaction_id
    HAVING count(DISTINCT [amount]) > 1
"""

DECODED_CHANGES_SQL = f"""
    SELECT message_id, op, seq, {_payment_sql("image", tuple(PAYMENTS_SCHEMA.names))}
    FROM (
        SELECT message_id, try_cast(message AS JSON) AS envelope, (envelope ->> 'op') AS op,
               CASE WHEN json_type(envelope, 'seq') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(envelope ->> 'seq' AS BIGINT) END AS seq,
               json_extract(envelope, if(op = 'd', 'before', 'after')) AS image
        FROM payment_changes
    )
    WHERE op IN ('c', 'u', 'd') AND seq IS NOT NULL AND transaction_id IS NOT NULL
"""

LIVE_CHANGED_PAYMENTS_SQL = f"""
    SELECT {PAYMENT_COLUMNS}, seq
    FROM ({DECODED_CHANGES_SQL})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC, message_id DESC) = 1
        AND op != 'd'
"""

MERGED_PAYMENTS_SQL = f"""
    SELECT * FROM payments ANTI JOIN ({DECODED_CHANGES_SQL}) USING (transaction_id)
    UNION ALL
    SELECT {PAYMENT_COLUMNS} FROM ({LIVE_CHANGED_PAYMENTS_SQL})
"""

VERSION_HISTORY_SQL = f"""
    SELECT transaction_id, seq AS from_seq, lead(seq) OVER by_seq AS to_seq,
           (count(*) FILTER (op != 'd') OVER by_seq)::INT AS version_no,
           lead(op) OVER by_seq AS ended_by, amount, merchant_name, voucher_code
    FROM (
        FROM ({DECODED_CHANGES_SQL})
        QUALIFY row_number() OVER (PARTITION BY transaction_id, seq ORDER BY message_id DESC) = 1
    )
    WINDOW by_seq AS (PARTITION BY transaction_id ORDER BY seq)
    QUALIFY op != 'd'
"""

FEED_HEALTH_SQL = f"""
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS records,
           count(fault) AS invalid_records, count(*) FILTER (delay > 3600) AS late_records,
           max(delay) AS max_delay_seconds
    FROM (
        SELECT *, CASE WHEN fault IS NULL AND payment_ts <= received_at
                       THEN (epoch_us(received_at) - epoch_us(payment_ts)) // 1000000 END AS delay
        FROM ({_PARSED_FEED})
    )
    GROUP BY received_hour
"""

CHANGE_GAPS_SQL = f"""
    WITH changes AS (
        SELECT transaction_id, seq, op, amount,
               json_extract(try_cast(message AS JSON), 'before') AS earlier
        FROM ({DECODED_CHANGES_SQL}) JOIN payment_changes USING (message_id)
        QUALIFY row_number() OVER (PARTITION BY transaction_id, seq ORDER BY message_id DESC) = 1
    ), played AS (
        SELECT transaction_id, seq, op, {_amount_sql("earlier")} AS amount_before,
               coalesce(lag(op) OVER by_seq != 'd', payments.transaction_id IS NOT NULL) AS live,
               lag(changes.amount, 1, payments.amount) OVER by_seq AS last_amount
        FROM changes LEFT JOIN payments USING (transaction_id)
        WINDOW by_seq AS (PARTITION BY transaction_id ORDER BY seq)
    )
    SELECT transaction_id, seq, op, amount_before, if(live, last_amount, NULL) AS held_amount,
           CASE WHEN op = 'c' AND live THEN 'inserts_live_row'
                WHEN op != 'c' AND NOT live THEN 'changes_absent_row'
                WHEN op != 'c' AND amount_before IS NOT NULL
                    AND amount_before IS DISTINCT FROM held_amount THEN 'amount_differs'
           END AS finding
    FROM played
    WHERE finding IS NOT NULL
"""

EXPORTED_PAYMENTS_SQL = "SELECT * FROM payments"

DASHBOARD_TOTALS_SQL = """
    SELECT grouping(payment_date, country, payment_method)::INT AS rolled_up,
           currency, payment_date, country, payment_method, count(*) AS payment_count,
           count(DISTINCT user_id) AS user_count, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM (SELECT *, payment_ts::DATE AS payment_date FROM payments)
    GROUP BY currency, CUBE (payment_date, country, payment_method)
"""

TOP_MERCHANTS_SQL = """
    SELECT country, currency,
           row_number() OVER (
               PARTITION BY country, currency ORDER BY sum(amount) DESC, merchant_name
           )::INT AS position,
           merchant_name, sum(amount)::DECIMAL(28, 2) AS total_amount, count(*) AS payment_count
    FROM payments
    WHERE COLUMNS(['country', 'currency', 'merchant_name', 'amount']) IS NOT NULL
    GROUP BY country, currency, merchant_name
    QUALIFY position <= 5
"""

AFFILIATE_TOTALS_SQL = """
    SELECT affiliate_id, currency, count(*) AS payment_count,
           count(*) FILTER (voucher_code != '') AS voucher_count,
           voucher_count / payment_count AS voucher_share,
           coalesce(sum(amount) FILTER (payment_method = 'credit_card'), 0)::DECIMAL(28, 2)
               AS credit_card_amount,
           coalesce(sum(amount) FILTER (payment_method = 'debit_card'), 0)::DECIMAL(28, 2)
               AS debit_card_amount,
           coalesce(sum(amount) FILTER (payment_method = 'online_transfer'), 0)::DECIMAL(28, 2)
               AS online_transfer_amount,
           (coalesce(sum(amount), 0) - credit_card_amount - debit_card_amount
               - online_transfer_amount)::DECIMAL(28, 2) AS other_amount
    FROM payments
    GROUP BY affiliate_id, currency
"""

RECENT_ACTIVITY_SQL = """
    SELECT transaction_id, user_id, payment_ts,
           count(*) OVER (
               PARTITION BY user_id ORDER BY payment_ts RANGE INTERVAL 1 HOUR PRECEDING
           ) AS hour_count,
           sum(amount) OVER (
               PARTITION BY user_id, currency ORDER BY payment_ts RANGE INTERVAL 1 HOUR PRECEDING
           )::DECIMAL(28, 2) AS hour_amount,
           max(payment_ts) OVER (
               PARTITION BY user_id ORDER BY payment_ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS previous_ts
    FROM payments
    WHERE user_id IS NOT NULL AND payment_ts IS NOT NULL
"""

ADDRESS_RINGS_SQL = """
    WITH RECURSIVE shared AS (
        FROM (SELECT DISTINCT user_id, ip_address FROM payments)
        WHERE user_id IS NOT NULL AND ip_address IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY ip_address) BETWEEN 2 AND 20
    ), links AS (
        SELECT DISTINCT a.user_id, b.user_id AS other FROM shared a JOIN shared b USING (ip_address)
    ), reached (user_id, other) AS (
        FROM links
        UNION
        SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
    )
    SELECT ring_id, count(DISTINCT user_id) AS user_count, count(*) AS payment_count,
           count(*) FILTER (voucher_code != '') AS voucher_count
    FROM (SELECT user_id, min(other) AS ring_id FROM reached GROUP BY user_id)
    JOIN payments USING (user_id)
    GROUP BY ring_id
"""
