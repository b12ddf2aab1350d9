"""The results of :mod:`shoplens.plans.tables` restated as DuckDB SQL, for independent checks.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``page_views``, ``tracks``, ``order_completed``,
``identifies``). They restate the typing and counting rules in plain SQL and
serve as an independent check of the Spark plans. Timestamps come out as
naive UTC values.
"""

from __future__ import annotations


def _ts(x: str) -> str:
    """Client timestamp text to a UTC timestamp, NULL unless it matches the whole pattern."""
    return (
        rf"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        rf"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
    )


def _num(x: str) -> str:
    """Numeric text (sign, exponent, spaces, NaN, Infinity) to double, else NULL."""
    return (
        rf"CASE WHEN regexp_full_match({x}, '\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*') "
        rf"THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END"
    )


def _int(x: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS INTEGER)"


def _utc(x: str) -> str:
    """A zone-aware timestamp as the naive UTC value Spark returns."""
    return f"timezone('UTC', {x})"


def _key(uid: str = "user_id", mail: str = "email") -> str:
    return f"(coalesce({uid}, '') || '||' || lower(coalesce({mail}, '')))"


TYPED_INPUTS = f"""
typed_pages AS (
  SELECT * REPLACE ({_ts('timestamp')} AS timestamp, {_utc('received_at')} AS received_at) FROM page_views
), typed_tracks AS (
  SELECT * REPLACE ({_ts('timestamp')} AS timestamp, {_utc('received_at')} AS received_at) FROM tracks
), typed_orders AS (
  SELECT * REPLACE ({_ts('timestamp')} AS timestamp,
                    {_utc('received_at')} AS received_at,
                    {_num('order_value')} AS order_value,
                    {_int('items_purchased')} AS items_purchased)
  FROM order_completed
), page_events AS (
  SELECT anonymous_id, user_id, email, context_session_id AS session_id, timestamp,
         page_url AS url, 'page_view' AS event_name
  FROM typed_pages
), track_events AS (
  SELECT anonymous_id, user_id, email, context_session_id AS session_id, timestamp,
         event_name, CAST(NULL AS VARCHAR) AS url
  FROM typed_tracks
), fact_events AS (
  SELECT anonymous_id, user_id, email, session_id, timestamp, url, event_name,
         CAST(timestamp AS DATE) AS event_date
  FROM (SELECT * FROM page_events UNION ALL BY NAME SELECT * FROM track_events)
), fact_orders AS (
  SELECT order_id, timestamp, CAST(timestamp AS DATE) AS order_date,
         context_session_id AS session_id, user_id, email, anonymous_id,
         {_key()} AS user_key, order_value, items_purchased
  FROM typed_orders
), event_rollup AS (
  SELECT {_key()} AS user_key,
         min(timestamp) AS event_first_timestamp, max(timestamp) AS event_last_timestamp,
         count(DISTINCT session_id) AS total_sessions, count(*) AS total_events
  FROM fact_events GROUP BY 1
), order_rollup AS (
  SELECT user_key,
         min(timestamp) AS order_first_timestamp, max(timestamp) AS order_last_timestamp,
         sum(order_value) AS total_revenue, count(DISTINCT order_id) AS total_orders
  FROM fact_orders GROUP BY 1
), order_rollup_rounded AS (
  SELECT user_key,
         min(timestamp) AS order_first_timestamp, max(timestamp) AS order_last_timestamp,
         CASE WHEN count(*) FILTER (WHERE isnan(order_value)) > 0
                OR (count(*) FILTER (WHERE order_value = 'Infinity'::DOUBLE) > 0
                    AND count(*) FILTER (WHERE order_value = '-Infinity'::DOUBLE) > 0) THEN 'NaN'::DOUBLE
              WHEN count(*) FILTER (WHERE order_value = 'Infinity'::DOUBLE) > 0 THEN 'Infinity'::DOUBLE
              WHEN count(*) FILTER (WHERE order_value = '-Infinity'::DOUBLE) > 0 THEN '-Infinity'::DOUBLE
              ELSE CAST(round(sum(CAST(order_value AS DECIMAL(38, 10))), 2) AS DOUBLE) END AS total_revenue,
         count(DISTINCT order_id) AS total_orders
  FROM fact_orders GROUP BY 1
), activity AS (
  SELECT * FROM event_rollup LEFT JOIN order_rollup USING (user_key)
), activity_rounded AS (
  SELECT * FROM event_rollup LEFT JOIN order_rollup_rounded USING (user_key)
)"""


def _snapshot_select(source: str, as_of: str) -> str:
    return f"""
SELECT user_key, event_first_timestamp, event_last_timestamp, total_sessions, total_events,
       order_first_timestamp, order_last_timestamp, total_revenue, total_orders,
       CASE WHEN total_orders > 0 THEN total_revenue / total_orders END AS aov,
       CASE WHEN total_sessions > 0 THEN total_orders / total_sessions
            ELSE CAST(0 AS DOUBLE) END AS conversion_rate,
       CAST(DATE '{as_of}' - CAST(event_last_timestamp AS DATE) AS INTEGER) AS days_since_last_event,
       CAST(DATE '{as_of}' - CAST(order_last_timestamp AS DATE) AS INTEGER) AS days_since_last_order,
       DATE '{as_of}' AS snapshot_date
FROM {source}"""


def _with(body: str) -> str:
    return f"WITH {TYPED_INPUTS}\n{body}"


def user_stats_sql(as_of: str) -> str:
    """The per-user snapshot for ``as_of``."""
    return _with(_snapshot_select("activity", as_of))


def user_stats_rounded_sql(as_of: str) -> str:
    """The per-user snapshot with revenue rounded to cents before averaging."""
    return _with(_snapshot_select("activity_rounded", as_of))


TRACKS_WITH_USER_KEY_SQL = f"SELECT message_id, user_id, email, {_key()} AS user_key FROM tracks"

PARSED_TRACK_TIMESTAMPS_SQL = (
    f"SELECT message_id, timestamp AS timestamp_text, {_ts('timestamp')} AS timestamp FROM tracks"
)

ORDER_MEASURES_SQL = (
    f"SELECT message_id, order_id, {_num('order_value')} AS order_value, "
    f"{_int('items_purchased')} AS items_purchased FROM order_completed"
)

TYPED_PAGE_VIEWS_SQL = _with("SELECT * FROM typed_pages")
TYPED_TRACKS_SQL = _with("SELECT * FROM typed_tracks")
TYPED_ORDERS_SQL = _with("SELECT * FROM typed_orders")
PAGE_EVENTS_SQL = _with("SELECT * FROM page_events")
TRACK_EVENTS_SQL = _with("SELECT * FROM track_events")
ORDER_DATES_SQL = _with(
    "SELECT message_id, order_id, timestamp, CAST(timestamp AS DATE) AS order_date FROM typed_orders"
)
UNION_EVENTS_SQL = _with("SELECT * FROM page_events UNION ALL BY NAME SELECT * FROM track_events")
FACT_EVENTS_SQL = _with("SELECT * FROM fact_events")
FACT_ORDERS_SQL = _with("SELECT * FROM fact_orders")
USER_EVENT_ROLLUP_SQL = _with("SELECT * FROM event_rollup")
USER_ORDER_ROLLUP_SQL = _with("SELECT * FROM order_rollup")
USER_ACTIVITY_SQL = _with("SELECT * FROM activity")
AVERAGE_ORDER_VALUE_SQL = _with(
    "SELECT user_key, total_revenue, total_orders, "
    "CASE WHEN total_orders > 0 THEN total_revenue / total_orders END AS aov FROM activity"
)
CONVERSION_RATE_SQL = _with(
    "SELECT user_key, total_sessions, total_orders, "
    "CASE WHEN total_sessions > 0 THEN total_orders / total_sessions ELSE CAST(0 AS DOUBLE) END "
    "AS conversion_rate FROM activity"
)


def event_recency_sql(as_of: str) -> str:
    """Days since each key's last event."""
    return _with(
        f"SELECT user_key, event_last_timestamp, "
        f"CAST(DATE '{as_of}' - CAST(event_last_timestamp AS DATE) AS INTEGER) AS days_since_last_event "
        f"FROM event_rollup"
    )


def order_recency_sql(as_of: str) -> str:
    """Days since each snapshot key's last order."""
    return _with(
        f"SELECT user_key, order_last_timestamp, "
        f"CAST(DATE '{as_of}' - CAST(order_last_timestamp AS DATE) AS INTEGER) AS days_since_last_order "
        f"FROM activity"
    )


def snapshot_stamp_sql(as_of: str) -> str:
    """Every snapshot key with the run date."""
    return _with(f"SELECT user_key, DATE '{as_of}' AS snapshot_date FROM activity")


def top_revenue_users_sql(as_of: str, k: int = 100) -> str:
    """The ``k`` highest-revenue snapshot keys."""
    return _with(
        f"""SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, user_key) AS INTEGER) AS revenue_rank,
       user_key, total_revenue, total_orders, aov
FROM ({_snapshot_select('activity', as_of)}) s
WHERE total_revenue IS NOT NULL AND NOT isnan(total_revenue)
ORDER BY total_revenue DESC, user_key LIMIT {k}"""
    )


def rfm_scores_sql(as_of: str) -> str:
    """Exact RFM quintile scores of the snapshot's buyers."""
    return _with(
        f"""SELECT user_key,
       CAST(1 + floor(5 * (r - 1) / n) AS INTEGER) AS recency_score,
       CAST(1 + floor(5 * (f - 1) / n) AS INTEGER) AS frequency_score,
       CAST(1 + floor(5 * (m - 1) / n) AS INTEGER) AS monetary_score,
       CAST(100 * (1 + floor(5 * (r - 1) / n)) + 10 * (1 + floor(5 * (f - 1) / n))
            + (1 + floor(5 * (m - 1) / n)) AS INTEGER) AS rfm_cell
FROM (
  SELECT user_key,
         rank() OVER (ORDER BY days_since_last_order DESC) AS r,
         rank() OVER (ORDER BY total_orders) AS f,
         rank() OVER (ORDER BY total_revenue) AS m,
         count(*) OVER () AS n
  FROM ({_snapshot_select('activity', as_of)}) s
  WHERE total_orders >= 1 AND days_since_last_order IS NOT NULL
    AND total_revenue IS NOT NULL AND NOT isnan(total_revenue)
) ranked"""
    )


def _quality(table: str, orders: bool) -> str:
    if orders:
        items = _num("items_purchased")
        order_cols = f"""
       count(*) FILTER (WHERE order_value IS NOT NULL AND {_num('order_value')} IS NULL) AS bad_order_values,
       count(*) FILTER (WHERE {items} IS NOT NULL AND NOT isnan({items}) AND NOT isinf({items})
                          AND fmod({items}, 1) <> 0) AS fractional_items,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids"""
    else:
        order_cols = """
       CAST(NULL AS BIGINT) AS bad_order_values, CAST(NULL AS BIGINT) AS fractional_items,
       CAST(NULL AS BIGINT) AS null_order_ids"""
    return f"""SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND ({_ts('timestamp')}) IS NULL) AS bad_timestamps,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
       count(*) FILTER (WHERE context_session_id IS NULL) AS null_sessions,
       count(*) FILTER (WHERE user_id IS NULL AND email IS NULL) AS anonymous_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,{order_cols}
FROM {table}"""


RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_quality("page_views", False), _quality("tracks", False), _quality("order_completed", True)]
)

ORDERS_OUTSIDE_SNAPSHOT_SQL = _with(
    f"""SELECT user_key, count(*) AS order_rows, count(DISTINCT order_id) AS total_orders,
       sum(order_value) AS total_revenue
FROM fact_orders
WHERE user_key NOT IN (SELECT {_key()} FROM fact_events)
GROUP BY user_key"""
)

SNAPSHOT_SUMMARY_SQL = _with(
    f"""SELECT (SELECT count(*) FROM fact_events) AS event_rows,
       (SELECT count(*) FROM fact_orders) AS order_rows,
       (SELECT count(*) FROM activity) AS user_keys,
       (SELECT count(*) FROM activity WHERE total_orders IS NULL) AS keys_without_orders,
       (SELECT count(*) FROM activity WHERE total_sessions = 0) AS zero_session_keys,
       (SELECT count(*) FROM activity WHERE total_sessions > 0 AND total_orders / total_sessions > 1)
         AS rate_above_one,
       coalesce((SELECT total_events FROM activity WHERE user_key = '||'), 0) AS anonymous_events,
       (SELECT count(DISTINCT user_key) FROM fact_orders
         WHERE user_key NOT IN (SELECT user_key FROM activity)) AS dropped_order_keys,
       (SELECT sum(total_revenue) FROM activity
         WHERE total_revenue IS NOT NULL AND NOT isnan(total_revenue)) AS snapshot_revenue,
       (SELECT sum(order_value) FROM fact_orders
         WHERE order_value IS NOT NULL AND NOT isnan(order_value)) AS fact_revenue"""
)

USER_KEY_SPLITS_SQL = _with(
    f"""SELECT user_id, count(DISTINCT user_key) AS user_keys, CAST(sum(e) AS BIGINT) AS event_rows,
       CAST(sum(o) AS BIGINT) AS order_rows,
       CAST(max(CASE WHEN user_key = user_id || '||' THEN 1 ELSE 0 END) AS BIGINT) AS keys_without_email
FROM (SELECT user_id, {_key()} AS user_key, 1 AS e, 0 AS o FROM fact_events WHERE user_id IS NOT NULL
      UNION ALL
      SELECT user_id, user_key, 0, 1 FROM fact_orders WHERE user_id IS NOT NULL) r
GROUP BY user_id
HAVING count(DISTINCT user_key) >= 2"""
)

DAILY_EVENT_COUNTS_SQL = _with(
    f"""SELECT event_date, event_name, count(*) AS events, count(DISTINCT {_key()}) AS user_keys,
       count(DISTINCT session_id) AS sessions
FROM fact_events GROUP BY event_date, event_name"""
)

DAILY_ORDER_REVENUE_SQL = _with(
    """SELECT order_date, count(*) AS order_rows, count(DISTINCT order_id) AS orders,
       sum(order_value) AS revenue, CAST(sum(items_purchased) AS BIGINT) AS items,
       count(DISTINCT user_key) AS buyers
FROM fact_orders GROUP BY order_date"""
)

ORDER_VALUE_BANDS_SQL = f"""
WITH once AS (
  SELECT ({_ts('"timestamp"')})::DATE AS order_date, {_num("order_value")} AS value FROM order_completed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, message_id) = 1
), known AS (SELECT order_date, CASE WHEN NOT isnan(value) THEN value END AS value FROM once)
SELECT order_date, CASE WHEN value IS NOT NULL THEN len(list_filter([0, 25, 50, 100, 250], lambda bound: bound <= value)) END::INT AS band,
  count(*) AS orders, sum(value) AS revenue FROM known GROUP BY ALL"""

SESSION_ROLLUP_SQL = _with(
    f"""SELECT session_id,
       count(*) FILTER (WHERE is_event) AS events,
       count(*) FILTER (WHERE is_page) AS page_views,
       min(timestamp) AS first_event_at, max(timestamp) AS last_event_at,
       count(DISTINCT user_key) AS user_keys, count(DISTINCT order_id) AS orders,
       sum(order_value) AS revenue
FROM (SELECT session_id, TRUE AS is_event, is_page, timestamp,
             {_key()} AS user_key, CAST(NULL AS VARCHAR) AS order_id, CAST(NULL AS DOUBLE) AS order_value
      FROM (SELECT *, TRUE AS is_page FROM page_events UNION ALL BY NAME SELECT *, FALSE AS is_page FROM track_events)
      WHERE session_id IS NOT NULL
      UNION ALL
      SELECT session_id, FALSE, FALSE, CAST(NULL AS TIMESTAMP), user_key, order_id, order_value
      FROM fact_orders WHERE session_id IS NOT NULL) u
GROUP BY session_id"""
)

IDENTIFIES_SCAN_SQL = f"""SELECT message_id, anonymous_id, user_id, email, {_key()} AS user_key,
       {_ts('timestamp')} AS timestamp,
       context_traits.plan AS plan, context_traits.country AS country,
       context_traits.marketing_opt_in AS marketing_opt_in, {_utc('received_at')} AS received_at
FROM identifies"""


def _tokens_to_null(col: str) -> str:
    tokens = ", ".join(
        "'" + t + "'"
        for t in (
            "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
            "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
        )
    )
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


# A blank CSV field reads back as NULL.
TRACKS_CSV_SCAN_SQL = (
    "SELECT "
    + ", ".join(
        f"nullif({c}, '') AS {c}"
        for c in (
            "message_id", "anonymous_id", "user_id", "email", "context_session_id", "timestamp",
            "event_name", "properties", "context_user_agent", "context_library_name",
        )
    )
    + f", {_utc('received_at')} AS received_at FROM tracks"
)

ORDERS_OBJECT_CSV_SCAN_SQL = f"""SELECT {_tokens_to_null('message_id')} AS message_id,
       {_tokens_to_null('order_id')} AS order_id,
       {_tokens_to_null('anonymous_id')} AS anonymous_id,
       {_tokens_to_null('user_id')} AS user_id,
       {_tokens_to_null('email')} AS email,
       {_tokens_to_null('context_session_id')} AS context_session_id,
       {_tokens_to_null('timestamp')} AS timestamp,
       {_num(_tokens_to_null('order_value'))} AS order_value,
       {_tokens_to_null('items_purchased')} AS items_purchased,
       strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S.%f') AS received_at
FROM order_completed"""

IDENTIFIES_LANDING_SQL = """SELECT message_id, anonymous_id, user_id, email, timestamp,
       strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S.%f') AS received_at
FROM identifies"""


def snapshot_two_dates_sql(first: str, second: str) -> str:
    """Snapshots for two run dates stacked, as stored in one date-partitioned location."""
    return _with(
        _snapshot_select("activity", first) + "\nUNION ALL\n" + _snapshot_select("activity", second)
    )


_IDENTITY_CTE = """
id_rows AS (
  SELECT list_filter([CASE WHEN anonymous_id IS NOT NULL THEN 'anonymous_id:' || anonymous_id END,
                      CASE WHEN user_id IS NOT NULL THEN 'user_id:' || user_id END,
                      CASE WHEN email IS NOT NULL THEN 'email:' || lower(email) END], lambda x: x IS NOT NULL) AS ids
  FROM (SELECT anonymous_id, user_id, email FROM identifies
        UNION ALL SELECT anonymous_id, user_id, email FROM page_views
        UNION ALL SELECT anonymous_id, user_id, email FROM tracks
        UNION ALL SELECT anonymous_id, user_id, email FROM order_completed) r
), id_nodes AS (
  SELECT DISTINCT unnest(ids) AS node FROM id_rows
), id_edges AS (
  SELECT DISTINCT a AS src, b AS dst FROM (
    SELECT ids[1] AS a, unnest(ids[2:]) AS b FROM id_rows WHERE len(ids) >= 2
    UNION ALL
    SELECT unnest(ids[2:]) AS a, ids[1] AS b FROM id_rows WHERE len(ids) >= 2)
  WHERE a <> b
), reach(node, label) AS (
  SELECT node, node FROM id_nodes
  UNION
  SELECT e.dst, r.label FROM reach r JOIN id_edges e ON e.src = r.node
), person AS (
  SELECT node, min(label) AS person_id FROM reach GROUP BY node
), sized AS (
  SELECT node, person_id, count(*) OVER (PARTITION BY person_id) AS component_size FROM person
)"""

IDENTITY_STITCHING_SQL = f"""WITH RECURSIVE {_IDENTITY_CTE}
SELECT split_part(node, ':', 1) AS id_type, substr(node, strpos(node, ':') + 1) AS id_value,
       person_id, component_size
FROM sized"""

STITCHED_USER_STATS_SQL = f"""WITH RECURSIVE {_IDENTITY_CTE}, {TYPED_INPUTS},
stitched AS (
  SELECT p.person_id, 1 AS e, f.session_id, f.timestamp, CAST(NULL AS VARCHAR) AS order_id,
         CAST(NULL AS DOUBLE) AS order_value
  FROM fact_events f LEFT JOIN person p
    ON p.node = coalesce('anonymous_id:' || f.anonymous_id, 'user_id:' || f.user_id, 'email:' || lower(f.email))
  UNION ALL
  SELECT p.person_id, 0, NULL, NULL, o.order_id, o.order_value
  FROM fact_orders o LEFT JOIN person p
    ON p.node = coalesce('anonymous_id:' || o.anonymous_id, 'user_id:' || o.user_id, 'email:' || lower(o.email))
)
SELECT person_id, CAST(sum(e) AS BIGINT) AS total_events, count(DISTINCT session_id) AS total_sessions,
       min(timestamp) AS event_first_timestamp, max(timestamp) AS event_last_timestamp,
       count(DISTINCT order_id) AS total_orders, sum(order_value) AS total_revenue
FROM stitched GROUP BY person_id"""


def preview_sql(as_of: str, n: int = 10) -> str:
    """The ``n`` smallest-keyed snapshot rows."""
    return _with(f"SELECT * FROM ({_snapshot_select('activity', as_of)}) s ORDER BY user_key LIMIT {n}")


CHECKOUT_FUNNEL_SQL = _with(
    r""", ev AS (
  SELECT event_date AS day, session_id,
         max(CASE WHEN regexp_replace(lower(trim(event_name)), '\s+', '_', 'g') = 'product_viewed' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN regexp_replace(lower(trim(event_name)), '\s+', '_', 'g') = 'product_added' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN regexp_replace(lower(trim(event_name)), '\s+', '_', 'g') = 'checkout_started' THEN 1 ELSE 0 END) AS c
  FROM fact_events WHERE session_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
), od AS (
  SELECT DISTINCT order_date AS day, session_id FROM fact_orders
  WHERE session_id IS NOT NULL AND order_date IS NOT NULL
), per AS (
  SELECT ev.*, CASE WHEN od.session_id IS NULL THEN 0 ELSE 1 END AS o
  FROM ev LEFT JOIN od ON od.day = ev.day AND od.session_id = ev.session_id
)
SELECT day AS event_date, count(*) AS sessions, CAST(sum(v) AS BIGINT) AS product_viewed_sessions,
       CAST(sum(a) AS BIGINT) AS product_added_sessions, CAST(sum(c) AS BIGINT) AS checkout_started_sessions,
       CAST(sum(o) AS BIGINT) AS ordered_sessions,
       count(*) FILTER (WHERE v = 1 AND a = 1 AND c = 1 AND o = 1) AS full_funnel_sessions
FROM per GROUP BY day"""
)

COHORT_RETENTION_SQL = _with(
    f""", key_weeks AS (
  SELECT DISTINCT {_key()} AS user_key, CAST(date_trunc('week', event_date) AS DATE) AS week
  FROM fact_events WHERE event_date IS NOT NULL
), firsts AS (
  SELECT week, min(week) OVER (PARTITION BY user_key) AS first FROM key_weeks
)
SELECT first AS cohort_week, count(*) FILTER (WHERE week = first) AS cohort_keys,
       count(*) FILTER (WHERE week - first = 7) AS week_1_keys,
       count(*) FILTER (WHERE week - first = 14) AS week_2_keys,
       count(*) FILTER (WHERE week - first = 28) AS week_4_keys,
       count(*) FILTER (WHERE week - first = 56) AS week_8_keys
FROM firsts GROUP BY first"""
)


def _late(table: str) -> str:
    delay = f"(epoch(received_at) - epoch({_ts('timestamp')}))"
    return f"""SELECT '{table}' AS table_name, CAST(timezone('UTC', received_at) AS DATE) AS received_date,
       CASE WHEN {delay} IS NULL THEN 'unparsed' WHEN {delay} < 0 THEN 'client_ahead'
            WHEN {delay} < 3600 THEN 'under_1h' WHEN {delay} < 86400 THEN '1h_to_1d'
            WHEN {delay} < 604800 THEN '1d_to_7d' ELSE 'over_7d' END AS lateness,
       count(*) AS rows
FROM {table} GROUP BY ALL"""


LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(_late(t) for t in ("page_views", "tracks", "order_completed"))


def _latest(col: str) -> str:
    return f"first({col} ORDER BY received_at DESC, message_id DESC) FILTER (WHERE {col} IS NOT NULL)"


USER_DIMENSION_SQL = f"""SELECT user_id,
       user_id || '||' || lower(coalesce({_latest('email')}, '')) AS user_key,
       {_latest('email')} AS email,
       {_latest('context_traits.plan')} AS plan,
       {_latest('context_traits.country')} AS country,
       {_latest('context_traits.marketing_opt_in')} AS marketing_opt_in,
       {_utc('min(received_at)')} AS first_identified_at, {_utc('max(received_at)')} AS last_identified_at,
       count(*) AS identify_calls, count(DISTINCT anonymous_id) AS devices
FROM identifies WHERE user_id IS NOT NULL GROUP BY user_id"""


def _json_field(name: str, value: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN '\"{name}\":' || to_json({value}) END"


TRACKS_WITH_HASHED_USER_KEY_SQL = f"""SELECT message_id, anonymous_id, user_id, email, {_key()} AS user_key,
       sha256('{{' || concat_ws(',', {_json_field('user_id', 'user_id')}, {_json_field('email', 'lower(email)')},
                                {_json_field('anonymous_id', 'anonymous_id')}) || '}}') AS hashed_user_key
FROM tracks"""


EVENT_TRANSITIONS_SQL = _with(
    r""", e AS (
  SELECT session_id, timestamp, regexp_replace(lower(trim(event_name)), '\s+', '_', 'g') AS name, event_date
  FROM fact_events WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
), p AS (
  SELECT event_date, lag(name) OVER w AS from_event, name AS to_event,
         lag(session_id) OVER w IS NOT NULL AS has_prev
  FROM e WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, name NULLS FIRST)
)
SELECT event_date, from_event, to_event, count(*) AS transitions
FROM p WHERE has_prev GROUP BY event_date, from_event, to_event"""
)


FUNNEL_BY_SOURCE_SQL = _with(
    r""", tr AS (
  SELECT CAST(timestamp AS DATE) AS day, context_library_name AS source, context_session_id AS session_id,
         regexp_replace(lower(trim(event_name)), '\s+', '_', 'g') AS name
  FROM typed_tracks WHERE context_session_id IS NOT NULL AND timestamp IS NOT NULL
), per AS (
  SELECT day, source, session_id,
         max(CASE WHEN name = 'product_viewed' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN name = 'product_added' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN name = 'checkout_started' THEN 1 ELSE 0 END) AS c
  FROM tr GROUP BY ALL
), od AS (
  SELECT DISTINCT order_date AS day, session_id FROM fact_orders
  WHERE session_id IS NOT NULL AND order_date IS NOT NULL
), joined AS (
  SELECT per.*, CASE WHEN od.session_id IS NULL THEN 0 ELSE 1 END AS o
  FROM per LEFT JOIN od ON od.day = per.day AND od.session_id = per.session_id
)
SELECT day AS event_date, source, count(*) AS sessions, CAST(sum(v) AS BIGINT) AS product_viewed_sessions,
       CAST(sum(a) AS BIGINT) AS product_added_sessions, CAST(sum(c) AS BIGINT) AS checkout_started_sessions,
       CAST(sum(o) AS BIGINT) AS ordered_sessions,
       count(*) FILTER (WHERE v = 1 AND a = 1 AND c = 1 AND o = 1) AS full_funnel_sessions
FROM joined GROUP BY day, source"""
)


REPEAT_PURCHASE_INTERVAL_SQL = _with(
    """, per_order AS (
  SELECT user_key, order_id, min(timestamp) AS placed_at FROM fact_orders
  WHERE order_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY user_key, order_id
), per_key AS (
  SELECT user_key, count(*) AS orders, CAST(min(placed_at) AS DATE) AS first_day,
         CAST(max(placed_at) AS DATE) AS last_day
  FROM per_order GROUP BY user_key
)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS first_order_month, count(*) AS buyers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_buyers, CAST(sum(orders - 1) AS BIGINT) AS intervals,
       CASE WHEN sum(orders - 1) > 0 THEN sum(last_day - first_day) / sum(orders - 1) END AS avg_days_between_orders
FROM per_key GROUP BY 1"""
)


BASKET_SIZE_TREND_SQL = _with(
    """, per_order AS (
  SELECT order_id, min(order_date) AS order_date, max(items_purchased) AS items FROM fact_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY order_id
)
SELECT order_date, count(*) AS orders, quantile_cont(items, 0.25) AS q1_items,
       quantile_cont(items, 0.5) AS median_items, quantile_cont(items, 0.75) AS q3_items,
       avg(items) AS mean_items
FROM per_order GROUP BY order_date"""
)
