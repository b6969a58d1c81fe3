"""DuckDB reference queries that the tests use to verify the Spark API jobs."""

from martwright.functions.sql import date_sql

_JSON_TYPES = {
    "TEXT": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_field_sql(value: str, path: str, sql_type: str) -> str:
    type_matches = f"json_type({value}, '$.{path}') IN ({_JSON_TYPES[sql_type]})"
    return f"CASE WHEN {type_matches} THEN try_cast({value} ->> '$.{path}' AS {sql_type}) END"


_PARSED_RESPONSES_SQL = """
    SELECT *, if(http_status = 200, try_cast(body AS JSON), NULL) AS parsed FROM api_responses
"""

_LAUNCH_LISTS_SQL = f"""
    SELECT url, response_id, fetched_at, json_extract(parsed, '$[*]') AS launches,
           lag(response_id) OVER by_time AS earlier_id, lead(response_id) OVER by_time AS later_id
    FROM ({_PARSED_RESPONSES_SQL})
    WHERE json_type(parsed) = 'ARRAY'
    WINDOW by_time AS (PARTITION BY url ORDER BY fetched_at, response_id)
"""

_LAUNCHES_SQL = f"""
    SELECT * EXCLUDE (launches), generate_subscripts(launches, 1)::INT AS launch_pos,
           unnest(launches) AS launch
    FROM ({_LAUNCH_LISTS_SQL})
"""

LANDED_DOCUMENTS_SQL = f"""
    WITH screened AS (
        SELECT *, coalesce(json_type(parsed) IN ('ARRAY', 'OBJECT'), false) AS good FROM ({_PARSED_RESPONSES_SQL})
    ), newest AS (
        FROM screened
        WHERE good
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT url, response_id, fetched_at, body AS document,
           if(json_type(parsed) = 'ARRAY', json_array_length(parsed), NULL)::BIGINT AS record_count,
           failed_responses
    FROM (SELECT url, count(*) FILTER (NOT good) AS failed_responses FROM screened GROUP BY url)
    LEFT JOIN newest USING (url)
"""

LAUNCH_PAYLOADS_SQL = f"""
    WITH launches AS (
        SELECT *, json_extract(launch, '$.payloads[*]') AS payloads
        FROM ({_LAUNCHES_SQL})
        WHERE later_id IS NULL
    ), payload_rows AS (
        SELECT url, launch_pos, generate_subscripts(payloads, 1)::INT AS payload_pos,
               unnest(payloads) AS payload
        FROM launches
    )
    SELECT url, launch_pos, coalesce(payload_pos, 0) AS payload_pos,
           {_json_field_sql("launch", "launch_id", "BIGINT")} AS launch_id,
           {_json_field_sql("launch", "mission", "TEXT")} AS mission,
           {date_sql("(launch ->> 'launch_date')")} AS launch_date,
           {_json_field_sql("launch", "success", "BOOLEAN")} AS success,
           {_json_field_sql("launch", "vehicle.name", "TEXT")} AS vehicle_name,
           {_json_field_sql("payload", "payload_id", "TEXT")} AS payload_id,
           {_json_field_sql("payload", "mass_kg", "DOUBLE")} AS mass_kg,
           CASE WHEN json_type(payload, '$.customers') = 'ARRAY'
                THEN json_array_length(payload, '$.customers')::INT END AS customer_count
    FROM launches LEFT JOIN payload_rows USING (url, launch_pos)
"""

FIELD_INVENTORY_SQL = f"""
    SELECT member.key AS field_name,
           CASE WHEN member.type IN ({_JSON_TYPES["DOUBLE"]}) THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type,
           count(*) AS occurrences, count(DISTINCT url) AS url_count,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (FROM ({_LAUNCHES_SQL}) WHERE json_type(launch) = 'OBJECT'), json_each(launch) AS member
    GROUP BY ALL
"""

SNAPSHOT_CHANGES_SQL = f"""
    WITH listed AS (
        SELECT response_id, later_id, {_json_field_sql("launch", "launch_id", "BIGINT")} AS launch_id,
               json_array(json_extract(launch, 'mission'), json_extract(launch, 'success'))
                   AS fields
        FROM ({_LAUNCHES_SQL})
        WHERE launch_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY response_id, launch_id ORDER BY launch_pos) = 1
    ), compared AS (
        SELECT response_id, launch_id,
               CASE WHEN earlier.fields IS NULL THEN 'added'
                    WHEN later.fields IS NULL THEN 'removed'
                    WHEN earlier.fields != later.fields THEN 'changed' END AS change_kind
        FROM listed AS later
        FULL JOIN (SELECT later_id AS response_id, launch_id, fields FROM listed) AS earlier
            USING (response_id, launch_id)
    )
    SELECT response_id, launch_id, url, fetched_at, change_kind
    FROM compared JOIN ({_LAUNCH_LISTS_SQL}) USING (response_id)
    WHERE earlier_id IS NOT NULL AND change_kind IS NOT NULL
"""
