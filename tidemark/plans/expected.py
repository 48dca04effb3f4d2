"""What the jobs in ``tidemark.plans.jobs`` return, stated as plain SQL.

Each constant is a DuckDB query over the source tables registered as views
under their own names. The test suite runs both and compares the results, so
these queries document the exact semantics of every job: day membership is
``d 00:00:00 <= cursor < d + 1 day``, null cursors are never selected and
repeated rows are all kept.
"""

from __future__ import annotations


def _landed_days_sql(source: str, table: str, cursor: str, first: str, last: str) -> str:
    """Rows per day of one table for every date from ``first`` to ``last`` (SQL expressions)."""
    return f"""
SELECT '{source}' AS source, '{table}' AS table_name, d.extract_date,
       coalesce(c.n, 0)::BIGINT AS row_count
FROM (SELECT unnest(generate_series(({first})::TIMESTAMP, ({last})::TIMESTAMP, INTERVAL 1 DAY))::DATE
             AS extract_date) d
LEFT JOIN (SELECT {cursor}::DATE AS extract_date, count(*) AS n FROM {table}
           WHERE {cursor} IS NOT NULL GROUP BY 1) c USING (extract_date)"""


def _seed(table: str, cursor: str) -> str:
    return f"(SELECT min({cursor})::DATE FROM {table})"


EVENTS_DAILY_COUNTS = _landed_days_sql("app", "events", "ts", _seed("events", "ts"), "DATE '2024-01-29'")

CALL_LOGS_DAILY_COUNTS = _landed_days_sql(
    "telephony", "call_logs", "updated_at", _seed("call_logs", "updated_at"), "DATE '2024-06-30'")

ACTIVE_CONFIG_DAILY_COUNTS = "\nUNION ALL\n".join(
    _landed_days_sql(src, tbl, cur, _seed(tbl, cur), "DATE '2024-06-30'")
    for src, tbl, cur in [
        ("telephony", "call_logs", "updated_at"),
        ("ordering", "work_orders", "created_at"),
        ("ordering", "order_status", "updated_at"),
        ("backoffice", "case_updates", "updated_at"),
        ("backoffice", "departments", "updated_at"),
    ]
)


def _legacy(source: str, table: str, relation: str, cursor: str, historic: str) -> str:
    sql = _landed_days_sql(source, relation, cursor, f"DATE '{historic}'", "DATE '2024-06-30'")
    return sql.replace(f"'{relation}' AS table_name", f"'{table}' AS table_name")


LEGACY_CONFIG_DAILY_COUNTS = "\nUNION ALL\n".join([
    _legacy("telephony", "call_logs", "call_logs", "updated_at", "2024-01-01"),
    _legacy("ordering", "work_orders", "work_orders", "created_at", "2024-01-01"),
    _legacy("ordering", "order_status", "order_status", "updated_at", "2024-01-01"),
    _legacy("backoffice", "case_updates", "case_updates", "updated_at", "2023-12-01"),
    _legacy("backoffice", "departments", "departments", "updated_at", "2023-12-01"),
    _legacy("frontoffice", "case_updates_fo", "case_updates", "updated_at", "2023-12-01"),
    _legacy("frontoffice", "departments", "departments", "updated_at", "2023-12-01"),
])

WORK_ORDERS_BATCHES = """
WITH s AS (SELECT min(created_at)::DATE AS first FROM work_orders),
d AS (SELECT unnest(generate_series(first::TIMESTAMP, DATE '2024-06-30'::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day,
             first FROM s),
b AS (SELECT day, ((day - first) // 31 + 1)::INTEGER AS batch_no FROM d),
c AS (SELECT created_at::DATE AS day, count(*) AS n FROM work_orders WHERE created_at IS NOT NULL GROUP BY 1)
SELECT batch_no, min(day) AS first_day, max(day) AS last_day, coalesce(sum(n), 0)::BIGINT AS row_count,
       max(day) AS watermark_after
FROM b LEFT JOIN c USING (day) GROUP BY batch_no"""

CONCURRENT_LOADS_STATE = """
SELECT * FROM (VALUES ('ordering', 'work_orders', DATE '2024-06-30'),
                      ('ordering', 'order_status', DATE '2024-06-30'))
  t(source, table_name, last_processed_date)"""

CASE_UPDATES_LANDED = """
SELECT *, year(updated_at)::INTEGER AS extract_year, month(updated_at)::INTEGER AS extract_month,
       updated_at::DATE AS extract_date
FROM case_updates WHERE updated_at IS NOT NULL"""

WORK_ORDERS_LANDED = """
SELECT *, year(created_at)::INTEGER AS extract_year, month(created_at)::INTEGER AS extract_month,
       created_at::DATE AS extract_date
FROM work_orders WHERE created_at IS NOT NULL"""

ORDER_STATUS_MAY = """
SELECT *, year(updated_at)::INTEGER AS extract_year, month(updated_at)::INTEGER AS extract_month,
       updated_at::DATE AS extract_date
FROM order_status WHERE updated_at >= TIMESTAMP '2024-05-01' AND updated_at < TIMESTAMP '2024-06-01'"""


def _calls_as_of(instant: str) -> str:
    return f"""
SELECT * FROM (SELECT DISTINCT * FROM call_logs WHERE updated_at < TIMESTAMP '{instant}')
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY revision DESC) = 1"""


CALLS_AS_OF_APRIL = _calls_as_of("2024-04-01")
CALLS_AS_OF_APRIL_8 = _calls_as_of("2024-04-08")

CALLS_ON_LEAP_DAY = """
SELECT * FROM call_logs WHERE updated_at >= TIMESTAMP '2024-02-29' AND updated_at < TIMESTAMP '2024-03-01'"""

CALLS_ON_LEAP_DAY_LEGACY = """
SELECT * FROM call_logs
WHERE updated_at >= TIMESTAMP '2024-02-29' AND updated_at < TIMESTAMP '2024-02-29 23:59:59'"""

ORDER_STATUS_SINCE_WATERMARK = """
SELECT * FROM order_status WHERE updated_at >= TIMESTAMP '2024-02-10' AND updated_at < TIMESTAMP '2024-02-20'"""

CALL_LOGS_DAY_KEYS = """
SELECT DISTINCT updated_at::DATE AS extract_date, year(updated_at)::INTEGER AS extract_year,
       month(updated_at)::INTEGER AS extract_month, strftime(updated_at, '%B') AS month_name,
       strftime(updated_at, 'telephony/call_logs/Year_%Y/%B_%Y/%Y-%m-%d.parquet') AS object_key
FROM call_logs WHERE updated_at IS NOT NULL"""

WORK_ORDERS_APRIL_COUNTS = """
SELECT d.extract_date, coalesce(c.n, 0)::BIGINT AS row_count
FROM (SELECT unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2024-04-30', INTERVAL 1 DAY))::DATE
             AS extract_date) d
LEFT JOIN (SELECT created_at::DATE AS extract_date, count(*) AS n FROM work_orders GROUP BY 1) c
USING (extract_date)"""

CALL_LOGS_PREVIEW = """
SELECT * FROM call_logs WHERE updated_at >= TIMESTAMP '2024-03-05' AND updated_at < TIMESTAMP '2024-03-06'
ORDER BY call_id, revision, synced_at LIMIT 20"""

_ACTIVE = [
    ("telephony", "call_logs", "updated_at"),
    ("ordering", "work_orders", "created_at"),
    ("ordering", "order_status", "updated_at"),
    ("backoffice", "case_updates", "updated_at"),
    ("backoffice", "departments", "updated_at"),
]

ACTIVE_MIN_CURSOR_DATES = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, '{t}' AS table_name, min({c})::DATE AS min_date FROM {t}" for s, t, c in _ACTIVE)

ACTIVE_BOOTSTRAP_STATE = f"""
SELECT source, table_name, min_date - 1 AS last_processed_date FROM ({ACTIVE_MIN_CURSOR_DATES})
WHERE min_date IS NOT NULL"""

# The latest saved document per key, flattened to one row per (source, table_name).
CURRENT_STATE = """
WITH latest AS (
  SELECT body FROM watermark_docs
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY written_at DESC, version_id DESC) = 1),
sources AS (SELECT body, unnest(json_keys(body::JSON)) AS source FROM latest),
tables AS (SELECT body, source, unnest(json_keys(body::JSON -> source)) AS table_name FROM sources)
SELECT source, table_name,
       try_cast(json_extract_string(body::JSON -> source -> table_name, '$.last_processed_date') AS DATE)
         AS last_processed_date
FROM tables"""

PENDING_DAYS = f"""
SELECT source, table_name, unnest(generate_series((last_processed_date + 1)::TIMESTAMP,
       TIMESTAMP '2024-03-19', INTERVAL 1 DAY))::DATE AS extract_date
FROM ({CURRENT_STATE}) s
WHERE last_processed_date IS NOT NULL AND last_processed_date < DATE '2024-03-19'"""

BACKLOG = f"""
SELECT source, table_name,
       greatest(DATE '2024-03-19' - last_processed_date, 0)::INTEGER AS pending_days,
       CASE WHEN last_processed_date < DATE '2024-03-19' THEN last_processed_date + 1 END AS first_pending,
       CASE WHEN last_processed_date < DATE '2024-03-19' THEN DATE '2024-03-19' END AS last_pending
FROM ({CURRENT_STATE}) s WHERE last_processed_date IS NOT NULL"""

LATE_CALL_ROWS = """
SELECT call_id, revision, updated_at::DATE AS extract_date, synced_at,
       (epoch_us(synced_at) - epoch_us(updated_at::DATE + INTERVAL 1 DAY + INTERVAL 9 HOUR)) / 3.6e9
         AS lateness_hours
FROM call_logs
WHERE updated_at IS NOT NULL AND synced_at >= updated_at::DATE + INTERVAL 1 DAY + INTERVAL 9 HOUR"""

_GROWING = [("call_logs", "updated_at"), ("work_orders", "created_at"),
            ("order_status", "updated_at"), ("case_updates", "updated_at")]

_CURSORS = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, {c} AS cursor FROM {t}" for t, c in _GROWING)

LAST_SECOND_ROWS = f"""
SELECT table_name, cursor::DATE AS extract_date, count(*) AS lost_rows
FROM ({_CURSORS}) x
WHERE cursor >= cursor::DATE + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND
GROUP BY 1, 2"""

EMPTY_DAYS = f"""
SELECT t.table_name, d.extract_date
FROM (SELECT DISTINCT table_name FROM ({_CURSORS}) x) t,
     (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY))::DATE
             AS extract_date) d
WHERE NOT EXISTS (SELECT 1 FROM ({_CURSORS}) y
                  WHERE y.table_name = t.table_name AND y.cursor::DATE = d.extract_date)"""

OUT_OF_RANGE_CURSORS = f"""
SELECT table_name, cursor AS cursor_value, count(*) AS row_count
FROM ({_CURSORS}) x
WHERE cursor < TIMESTAMP '2000-01-01' OR cursor >= TIMESTAMP '2024-07-02'
GROUP BY 1, 2"""

DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {c}::DATE AS extract_date, sum(n - 1)::BIGINT AS extra_copies
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) g WHERE n > 1 GROUP BY 2"""
    for t, c in [("call_logs", "updated_at"), ("order_status", "updated_at"), ("case_updates", "updated_at")])

ORPHAN_DEPARTMENTS = """
SELECT table_name, dept_id, count(*) AS row_count FROM (
  SELECT 'call_logs' AS table_name, dept_id FROM call_logs
  UNION ALL SELECT 'case_updates', dept_id FROM case_updates) x
WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
GROUP BY 1, 2"""

ORDER_STATUS_INTERVALS = """
SELECT order_id, status_seq, order_status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY status_seq) AS valid_to
FROM (SELECT DISTINCT order_id, status_seq, order_status, updated_at FROM order_status
      WHERE updated_at IS NOT NULL)"""

SOFT_DELETED_CASES = """
SELECT case_id, updated_at AS deleted_at, dept_id FROM (
  SELECT * FROM case_updates QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY update_seq DESC) = 1)
WHERE is_deleted"""

DAY_SIZE_PROFILE = f"""
SELECT table_name, cursor::DATE AS extract_date, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM ({_CURSORS}) x WHERE cursor IS NOT NULL GROUP BY 1, 2"""

TOP_CALLERS_PER_DAY = """
SELECT extract_date, rank::INTEGER AS rank, caller_number, row_count FROM (
  SELECT updated_at::DATE AS extract_date, caller_number, count(*) AS row_count,
         row_number() OVER (PARTITION BY updated_at::DATE ORDER BY count(*) DESC, caller_number) AS rank
  FROM call_logs WHERE updated_at IS NOT NULL AND caller_number IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 3"""

MISSED_CALL_VERSIONS = """
WITH v AS (SELECT DISTINCT call_id, revision, updated_at FROM call_logs WHERE updated_at IS NOT NULL),
r AS (SELECT v.*, (
        SELECT max(c.revision) FROM call_logs c
        WHERE c.call_id = v.call_id
          AND c.synced_at < v.updated_at::DATE + INTERVAL 1 DAY + INTERVAL 9 HOUR) AS visible
      FROM v)
SELECT call_id, revision, updated_at,
       CASE WHEN visible > revision THEN 'superseded' ELSE 'not_visible' END AS reason
FROM r WHERE visible IS NULL OR visible <> revision"""

FRESHNESS = f"""
WITH s AS ({CURRENT_STATE}),
m AS (
  SELECT 'telephony' AS source, 'call_logs' AS table_name, max(updated_at) AS max_cursor FROM call_logs
    WHERE updated_at < TIMESTAMP '2024-03-20'
  UNION ALL SELECT 'ordering', 'work_orders', max(created_at) FROM work_orders
    WHERE created_at < TIMESTAMP '2024-03-20'
  UNION ALL SELECT 'ordering', 'order_status', max(updated_at) FROM order_status
    WHERE updated_at < TIMESTAMP '2024-03-20'
  UNION ALL SELECT 'backoffice', 'case_updates', max(updated_at) FROM case_updates
    WHERE updated_at < TIMESTAMP '2024-03-20'
  UNION ALL SELECT 'backoffice', 'departments', max(updated_at) FROM departments
    WHERE updated_at < TIMESTAMP '2024-03-20')
SELECT s.source, s.table_name, s.last_processed_date,
       (DATE '2024-03-19' - s.last_processed_date)::INTEGER AS lag_days, m.max_cursor
FROM s LEFT JOIN m USING (source, table_name)
WHERE s.source IN ('telephony', 'ordering', 'backoffice')"""

ATTRIBUTE_KEYS = """
SELECT extract_date, attr_key, count(*) AS rows_with_key FROM (
  SELECT updated_at::DATE AS extract_date, unnest(list_distinct(json_keys(attributes::JSON))) AS attr_key
  FROM call_logs
  WHERE updated_at IS NOT NULL AND json_valid(attributes) AND json_type(attributes::JSON) = 'OBJECT')
GROUP BY 1, 2"""

CALL_TEMPLATE_DAYS = """
SELECT *, DATE '2024-02-10' AS extract_date FROM call_logs WHERE call_status = 'completed'
  AND updated_at >= TIMESTAMP '2024-02-10 00:00:00' AND updated_at < TIMESTAMP '2024-02-10 23:59:59'
UNION ALL
SELECT *, DATE '2024-02-11' FROM call_logs WHERE call_status = 'completed'
  AND updated_at >= TIMESTAMP '2024-02-11 00:00:00' AND updated_at < TIMESTAMP '2024-02-11 23:59:59'
UNION ALL
SELECT *, DATE '2024-02-12' FROM call_logs WHERE call_status = 'completed'
  AND updated_at >= TIMESTAMP '2024-02-12 00:00:00' AND updated_at < TIMESTAMP '2024-02-12 23:59:59'"""

CONNECTION_OPTIONS = """
WITH s AS (
  SELECT unnest(json_keys(body::JSON -> 'sources')) AS source, body::JSON -> 'sources' AS doc
  FROM source_configs WHERE config_name = 'prod_active'),
p AS (
  SELECT source, doc -> source ->> 'database_type' AS database_type,
         doc -> source -> 'params' ->> 'host' AS host, doc -> source -> 'params' ->> 'port' AS port,
         doc -> source -> 'params' ->> 'database' AS db
  FROM s)
SELECT source, database_type,
       CASE database_type
         WHEN 'mssql' THEN 'jdbc:sqlserver://' || host || ':' || port || ';databaseName=' || db
                           || ';encrypt=true;trustServerCertificate=false'
         WHEN 'postgresql' THEN 'jdbc:postgresql://' || host || ':' || port || '/' || db
         WHEN 'oracle' THEN 'jdbc:oracle:thin:@' || host || ':' || port || '/' || db END AS url,
       CASE database_type
         WHEN 'mssql' THEN 'com.microsoft.sqlserver.jdbc.SQLServerDriver'
         WHEN 'postgresql' THEN 'org.postgresql.Driver'
         WHEN 'oracle' THEN 'oracle.jdbc.OracleDriver' END AS driver,
       CASE database_type
         WHEN 'oracle' THEN 'TO_DATE(''2024-02-29 00:00:00'', ''YYYY-MM-DD HH24:MI:SS'')'
         ELSE chr(39) || '2024-02-29 00:00:00' || chr(39) END AS day_literal
FROM p"""

WATERMARK_VERSIONS = """
WITH d AS (SELECT *, json_valid(body) AS ok FROM watermark_docs),
s AS (SELECT version_id, object_key, written_at, body, unnest(json_keys(body::JSON)) AS source FROM d WHERE ok),
t AS (SELECT version_id, object_key, written_at, body, source,
             unnest(json_keys(body::JSON -> source)) AS table_name FROM s)
SELECT version_id, object_key, written_at, source, table_name,
       try_cast(json_extract_string(body::JSON -> source -> table_name, '$.last_processed_date') AS DATE)
         AS last_processed_date, true AS parsed
FROM t
UNION ALL
SELECT version_id, object_key, written_at, NULL, NULL, NULL::DATE, false FROM d WHERE NOT ok"""

LEGACY_STATE_REGISTERED = f"""
WITH s AS ({CURRENT_STATE}),
seeds(source, table_name, last_processed_date) AS (
  SELECT 'telephony', 'call_logs', (SELECT min(updated_at)::DATE - 1 FROM call_logs)
  UNION ALL SELECT 'ordering', 'work_orders', (SELECT min(created_at)::DATE - 1 FROM work_orders)
  UNION ALL SELECT 'ordering', 'order_status', (SELECT min(updated_at)::DATE - 1 FROM order_status)
  UNION ALL SELECT 'backoffice', 'case_updates', (SELECT min(updated_at)::DATE - 1 FROM case_updates)
  UNION ALL SELECT 'backoffice', 'departments', (SELECT min(updated_at)::DATE - 1 FROM departments)
  UNION ALL SELECT 'frontoffice', 'case_updates_fo', (SELECT min(updated_at)::DATE - 1 FROM case_updates)
  UNION ALL SELECT 'frontoffice', 'departments', (SELECT min(updated_at)::DATE - 1 FROM departments))
SELECT * FROM s
UNION ALL
SELECT * FROM seeds WHERE last_processed_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.source = seeds.source AND s.table_name = seeds.table_name)"""

LEGACY_STATE_FROM_HISTORIC_DATES = f"""
WITH s AS ({CURRENT_STATE}),
c AS (SELECT body::JSON -> 'sources' AS src FROM source_configs WHERE config_name = 'prod_legacy'),
k AS (SELECT src, unnest(json_keys(src)) AS source FROM c),
t AS (SELECT source, src -> source ->> 'historic_date' AS historic,
             unnest(json_keys(src -> source -> 'table_queries')) AS table_name FROM k)
SELECT * FROM s
UNION ALL
SELECT source, table_name, historic::DATE - 1 AS last_processed_date FROM t
WHERE historic IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.source = t.source AND s.table_name = t.table_name)"""

CONFIG_TABLES = """
WITH c AS (SELECT config_name, body,
                  CASE WHEN json_valid(body) THEN json_exists(body, '$.sources') ELSE false END AS ok
           FROM source_configs),
s AS (SELECT config_name, body::JSON -> 'sources' AS src, unnest(json_keys(body::JSON -> 'sources')) AS source
      FROM c WHERE ok),
t AS (SELECT config_name, source, src -> source AS spec,
             unnest(json_keys(src -> source -> 'table_queries')) AS table_name FROM s),
q AS (SELECT *, spec -> 'table_queries' -> table_name AS entry FROM t)
SELECT config_name, source, table_name, spec ->> 'database_type' AS database_type,
       CASE WHEN json_type(entry) = 'OBJECT' THEN entry ->> 'data_query' ELSE entry ->> '$' END AS data_query,
       CASE WHEN json_type(entry) = 'OBJECT' THEN entry ->> 'min_date_query' END AS min_date_query,
       spec ->> 'schedule_time' AS schedule_time,
       try_cast(spec ->> 'historic_date' AS DATE) AS historic_date,
       coalesce(spec ->> 'database_type' IN ('mssql', 'postgresql', 'oracle'), false) AS valid
FROM q
UNION ALL
SELECT config_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL::DATE, false FROM c WHERE NOT ok"""


ORDERS_WITH_LAST_CALL = """
WITH calls AS (
  SELECT call_id, customer_id, agent_id, created_at AS call_started_at FROM call_logs
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY revision DESC) = 1),
last AS (
  SELECT o.order_id, max(struct_pack(t := call_started_at, id := calls.call_id)) AS c
  FROM work_orders o JOIN calls USING (customer_id) WHERE call_started_at <= created_at GROUP BY o.order_id)
SELECT order_id, o.customer_id, c.id AS call_id, c.t AS call_started_at, calls.agent_id
FROM work_orders o LEFT JOIN last USING (order_id) LEFT JOIN calls ON calls.call_id = c.id"""


CUSTOMER_JOURNEYS = """
WITH contacts AS (
  SELECT customer_id, created_at AS t, 'call' AS kind FROM (
    SELECT * FROM call_logs QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY revision DESC) = 1)
  UNION ALL SELECT customer_id, created_at, 'order' FROM (SELECT DISTINCT order_id, customer_id, created_at FROM work_orders)
  UNION ALL SELECT customer_id, opened_at, 'case' FROM (
    SELECT * FROM case_updates QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY update_seq DESC) = 1)),
gaps AS (
  SELECT *, coalesce(t > lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 168 HOUR, true) AS new
  FROM contacts WHERE customer_id IS NOT NULL AND t IS NOT NULL),
numbered AS (
  SELECT *, (sum(new::INTEGER) OVER (PARTITION BY customer_id ORDER BY t))::INTEGER AS journey_no FROM gaps)
SELECT customer_id, journey_no, min(t) AS started_at, max(t) AS ended_at, count(*) FILTER (kind = 'call') AS calls,
       count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'case') AS cases
FROM numbered GROUP BY customer_id, journey_no"""


PEAK_CONCURRENT_CALLS = """
WITH calls AS (
  SELECT lower(trim(queue_name)) AS queue, created_at AS a,
         created_at + to_seconds(greatest(coalesce(wait_sec, 0), 0)::BIGINT + greatest(coalesce(duration_sec, 0), 0)) AS b
  FROM (SELECT * FROM call_logs QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY revision DESC) = 1)),
busy AS (SELECT * FROM calls WHERE b > a),
loads AS (
  SELECT x.queue, x.a, count(*) AS load FROM (SELECT DISTINCT queue, a FROM busy) x
  JOIN busy y ON y.queue IS NOT DISTINCT FROM x.queue AND y.a <= x.a AND y.b > x.a GROUP BY ALL)
SELECT a::DATE AS call_date, queue, max(load) AS peak_calls, arg_min(a, (-load, a)) AS peak_at FROM loads GROUP BY ALL"""
