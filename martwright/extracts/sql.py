"""DuckDB reference SQL for the extract jobs, used by the tests to verify the Spark results."""

from martwright.functions.sql import (
    date_sql,
    split_fields_sql,
    is_decimal_sql,
    money_sql,
    time_sql,
)
from martwright.mart.sql import MART_SQL
from martwright.schemas import SOURCE_TABLE_SCHEMAS, TEXT

_CARD_TABLES = ("cards", "card_status", "card_transactions")

_EXTRACT_LINES_SQL = rf"""
    SELECT line_id, file_name, line_text, name.entity, {date_sql("name.day")} AS file_date
    FROM (
        SELECT *, regexp_extract(
            file_name, '^(cards|cards_status|transactions)_([0-9-]+)\.csv$', ['entity', 'day']
        ) AS name
        FROM extract_lines
    )
    WHERE file_date IS NOT NULL
"""

VALIDATED_LINES_SQL = f"""
    WITH split AS (
        SELECT *, [nullif(text, '') FOR text IN {split_fields_sql("line_text")}] AS f
        FROM ({_EXTRACT_LINES_SQL})
    ), texts AS (
        SELECT *, 'card_num_md5;card_order_dt;url;cookie;load_date' AS header, f[1] AS card_num_md5,
               f[2] AS time_text, f[3] AS url, f[4] AS cookie, f[5] AS day_text
        FROM split WHERE entity = 'cards'
        UNION ALL BY NAME
        SELECT *, 'status;datetime;card_num;card_num_md5;load_date' AS header, f[1] AS status,
               f[2] AS time_text, f[3] AS card_num, f[4] AS card_num_md5, f[5] AS day_text
        FROM split WHERE entity = 'cards_status'
        UNION ALL BY NAME
        SELECT *, 'card_num;amount;transaction_datetime;load_date' AS header, f[1] AS card_num,
               f[2] AS amount_text, f[3] AS time_text, f[4] AS day_text
        FROM split WHERE entity = 'transactions'
    )
    SELECT *, {time_sql("time_text")} AS event_time, {money_sql("amount_text")} AS amount,
           {date_sql("day_text")} AS load_date,
           CASE WHEN line_text IN ('', header) THEN 'skipped'
                WHEN len(f) != len(string_split(header, ';')) THEN 'bad_shape'
                WHEN time_text IS NOT NULL AND event_time IS NULL
                  OR amount_text IS NOT NULL AND amount IS NULL
                  OR day_text IS NOT NULL AND load_date IS NULL THEN 'bad_value'
                WHEN load_date = file_date THEN 'accepted'
                ELSE 'other_day' END AS verdict
    FROM texts
"""

VALIDATION_REPORT_SQL = f"""
    SELECT file_name,
           count(*) FILTER (verdict = 'skipped') AS skipped_lines,
           count(*) FILTER (verdict = 'bad_shape') AS bad_shape_lines,
           count(*) FILTER (verdict = 'bad_value') AS bad_value_lines,
           count(*) FILTER (verdict = 'other_day') AS other_day_lines,
           count(*) FILTER (verdict = 'accepted') AS accepted_lines
    FROM ({VALIDATED_LINES_SQL})
    GROUP BY file_name
"""

TYPED_EXTRACTS_SQL = f"""
    SELECT line_id, entity, file_date, card_num, card_num_md5, status, event_time, amount, url,
           cookie, load_date
    FROM ({VALIDATED_LINES_SQL})
    WHERE verdict IN ('accepted', 'other_day')
"""

MART_FROM_LINES_SQL = f"""
    WITH accepted AS MATERIALIZED (
        FROM ({TYPED_EXTRACTS_SQL}) WHERE load_date = file_date
    ), cards AS (
        SELECT card_num_md5, event_time AS card_order_dt, url, cookie, load_date
        FROM accepted WHERE entity = 'cards'
    ), card_status AS (
        SELECT status, card_num, card_num_md5, load_date
        FROM accepted WHERE entity = 'cards_status'
    ), card_transactions AS (
        SELECT card_num, amount, event_time AS transaction_datetime, load_date
        FROM accepted WHERE entity = 'transactions'
    )
    FROM ({MART_SQL})
"""

ARRIVAL_CALENDAR_SQL = f"""
    WITH files AS (
        SELECT DISTINCT entity, file_date FROM ({_EXTRACT_LINES_SQL})
    ), bounds AS (
        SELECT coalesce(min(file_date) FILTER (entity = 'cards'), DATE '2024-08-01') AS first_day,
               greatest(first_day, max(file_date)) AS last_day
        FROM files
    ), days AS (
        SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS file_date
        FROM bounds
    )
    SELECT file_date,
           count(*) FILTER (entity = 'cards') > 0 AS has_cards,
           count(*) FILTER (entity = 'cards_status') > 0 AS has_status,
           count(*) FILTER (entity = 'transactions') > 0 AS has_transactions,
           count(entity) = 3 AS ready
    FROM days LEFT JOIN files USING (file_date)
    GROUP BY file_date
"""

INFERRED_TYPES_SQL = f"""
    WITH split AS (
        SELECT *, {split_fields_sql("line_text")} AS fields FROM extract_lines
    ), headers AS (
        SELECT file_name, arg_min(line_text, line_id) AS header, arg_min(fields, line_id) AS names
        FROM split
        GROUP BY file_name
    ), header_fields AS (
        SELECT file_name, generate_subscripts(names, 1)::INT AS position,
               unnest(names) AS column_name
        FROM headers
    ), cells AS (
        SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell
        FROM split JOIN headers USING (file_name)
        WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
    )
    SELECT file_name, position, column_name, count(cell) AS filled_values,
           CASE WHEN column_name = 'card_num' OR filled_values = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'integer'
                WHEN bool_and({is_decimal_sql("cell")}) THEN 'decimal'
                WHEN count({date_sql("cell")}) = filled_values THEN 'date'
                WHEN count({time_sql("cell")}) = filled_values THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM header_fields LEFT JOIN (FROM cells WHERE cell != '') USING (file_name, position)
    GROUP BY file_name, position, column_name
"""

LATE_ROWS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS entity, file_date,
           count(*) FILTER (load_date = file_date) AS on_time_rows,
           count(*) FILTER (load_date < file_date) AS late_rows,
           count(*) FILTER (load_date > file_date) AS early_rows,
           count(*) FILTER (load_date IS NULL) AS undated_rows,
           (max(file_date - load_date) FILTER (load_date < file_date))::INT AS max_days_late
    FROM {table}
    GROUP BY file_date
    """ for table in _CARD_TABLES)

REPEATED_ROWS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS entity, load_date, sum(copies)::BIGINT AS total_rows,
           count(*) AS distinct_rows, max(copies) AS max_copies,
           count(*) FILTER (files > 1) AS cross_file_sets
    FROM (
        SELECT * EXCLUDE (file_date), count(*) AS copies, count(DISTINCT file_date) AS files
        FROM {table}
        GROUP BY ALL
    )
    GROUP BY load_date
    """ for table in _CARD_TABLES)

EVENTS_AFTER_LOAD_DATE_SQL = """
    SELECT *, (epoch_us(event_time) - epoch_us(load_date::TIMESTAMP)) // 1000000 AS seconds_ahead
    FROM (
        SELECT 'card_status' AS entity, card_num, load_date, status_datetime AS event_time
        FROM card_status
        UNION ALL
        SELECT 'card_transactions', card_num, load_date, transaction_datetime
        FROM card_transactions
    )
    WHERE event_time > load_date::TIMESTAMP
"""

HASH_AUDIT_SQL = """
    SELECT card_num, card_num_md5, count(*) AS status_rows,
           CASE WHEN card_num_md5 = md5(card_num) THEN 'ok'
                WHEN lower(card_num_md5) = md5(card_num) THEN 'hash_case'
                WHEN length(card_num) < 16 AND lower(card_num_md5) = md5(lpad(card_num, 16, '0'))
                    THEN 'lost_zeros'
                ELSE 'mismatch' END AS verdict,
           CASE verdict WHEN 'lost_zeros' THEN lpad(card_num, 16, '0')
                        WHEN 'mismatch' THEN NULL
                        ELSE card_num END AS repaired_card_num
    FROM card_status
    WHERE card_num IS NOT NULL AND card_num_md5 IS NOT NULL
    GROUP BY card_num, card_num_md5
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS total_rows,
           count(*) FILTER (cell IS NULL) AS null_rows, count(DISTINCT cell) AS distinct_values,
           (min(length(cell::TEXT)) FILTER ({column.dataType == TEXT}))::INT AS min_length,
           (max(length(cell::TEXT)) FILTER ({column.dataType == TEXT}))::INT AS max_length
    FROM (SELECT {column.name} AS cell FROM {table})
    """
    for table in (*_CARD_TABLES, "payments")
    for column in SOURCE_TABLE_SCHEMAS[table]
)

PSEUDONYMIZED_TRANSACTIONS_SQL = """
    SELECT md5(card_num) AS card_num_md5, * EXCLUDE (card_num) FROM card_transactions
"""
