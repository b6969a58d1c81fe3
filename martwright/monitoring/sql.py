"""Reference DuckDB SQL for the run-log reports, used by tests to verify the Spark jobs."""

LATEST_RUNS_SQL = """
    SELECT datamart_name, load_date, count(*) OVER mart_day AS runs, total_rows, created_at,
           max(total_rows) OVER mart_day - min(total_rows) OVER mart_day AS count_spread
    FROM (SELECT DISTINCT * FROM run_log WHERE datamart_name IS NOT NULL AND load_date IS NOT NULL)
    WINDOW mart_day AS (PARTITION BY datamart_name, load_date)
    QUALIFY row_number() OVER (
        mart_day ORDER BY created_at DESC NULLS LAST, total_rows DESC NULLS LAST
    ) = 1
"""

MISSING_DAYS_SQL = """
    WITH runs AS (
        SELECT DISTINCT datamart_name, load_date FROM run_log
        WHERE datamart_name IS NOT NULL AND load_date IS NOT NULL
    ), due AS (
        SELECT datamart_name,
               unnest(generate_series(
                   min(load_date), (SELECT max(load_date) FROM runs), INTERVAL 1 DAY
               ))::DATE AS load_date
        FROM runs
        GROUP BY datamart_name
    ), missing AS (
        SELECT *, load_date - row_number() OVER (PARTITION BY datamart_name ORDER BY load_date)::INT
                   AS stretch
        FROM due ANTI JOIN runs USING (datamart_name, load_date)
    )
    SELECT datamart_name, min(load_date) AS gap_start, max(load_date) AS gap_end,
           count(*)::INT AS missing_days
    FROM missing
    GROUP BY datamart_name, stretch
"""

VOLUME_ALERTS_SQL = """
    WITH counts AS (
        SELECT * FROM run_log
        WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY datamart_name, load_date ORDER BY created_at DESC, total_rows DESC
        ) = 1
    )
    SELECT today.datamart_name, today.load_date, today.total_rows,
           median(earlier.total_rows)::DOUBLE AS baseline,
           CASE WHEN today.total_rows < baseline / 2 THEN 'drop'
                WHEN today.total_rows > baseline * 2 THEN 'spike' END AS alert
    FROM counts today
    JOIN counts earlier
      ON earlier.datamart_name = today.datamart_name
     AND today.load_date - earlier.load_date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3
    HAVING count(*) >= 4 AND alert IS NOT NULL
"""

_FAILURE_CONDITIONS = {
    ("cards", "card_num_md5", "not_null"): "value IS NULL",
    ("cards", "card_num_md5", "unique"): "count(value) OVER (PARTITION BY value) > 1",
    ("cards", "card_num_md5", "relationship"): """value IS NOT NULL
        AND NOT EXISTS (FROM card_status parent WHERE parent.card_num_md5 = value)""",
    (
        "card_status",
        "status",
        "accepted_values",
    ): "value NOT IN ('выдана', 'не выдана')",
    ("card_transactions", "card_num", "relationship"): """value IS NOT NULL
        AND NOT EXISTS (FROM card_status parent WHERE parent.card_num = value)""",
    ("payments", "transaction_id", "not_null"): "value IS NULL",
    (
        "payments",
        "transaction_id",
        "unique",
    ): "count(value) OVER (PARTITION BY value) > 1",
    ("payments", "currency", "accepted_values"): "value NOT IN ('USD', 'GBP')",
}

TABLE_TEST_RESULTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS test_kind,
           count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
           failed_rows = 0 AS passed
    FROM (SELECT {condition} AS fails FROM (SELECT {column} AS value FROM {table}))
    """ for (table, column, kind), condition in _FAILURE_CONDITIONS.items())
