"""The results over time as SQL for DuckDB over the raw tables, to compare with."""

_TIME = """CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH once AS (
  SELECT * FROM order_completed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, message_id) = 1
), placed AS (
  SELECT order_id, anonymous_id, {_TIME} AS moment,
    CASE WHEN regexp_full_match(trim(order_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity') THEN try_cast(trim(order_value) AS DOUBLE) END AS value
  FROM once
), links AS (
  SELECT anonymous_id, {_TIME} AS moment, nullif(regexp_extract(page_url, '[?&]utm_campaign=([^&#]*)', 1), '') AS link, received_at, message_id FROM page_views
), credited AS (
  SELECT o.order_id, any_value(o.value) AS value, arg_max(l.link, (l.moment, l.received_at, l.message_id)) AS campaign
  FROM placed o LEFT JOIN links l ON o.anonymous_id = l.anonymous_id AND l.moment <= o.moment AND l.link IS NOT NULL GROUP BY o.order_id
)
SELECT campaign, count(*) AS orders, sum(value) AS revenue FROM credited GROUP BY campaign
"""

INACTIVITY_SESSIONS_SQL = f"""
WITH events AS (
  SELECT anonymous_id, {_TIME} AS moment, context_session_id AS sent, 1 AS viewed FROM page_views
  UNION ALL SELECT anonymous_id, {_TIME}, context_session_id, 0 FROM tracks
), flagged AS (
  SELECT *, coalesce(moment > lag(moment) OVER (PARTITION BY anonymous_id ORDER BY moment) + INTERVAL 30 MINUTE, TRUE) AS starts
  FROM events WHERE anonymous_id IS NOT NULL AND moment IS NOT NULL
), numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY anonymous_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS number FROM flagged)
SELECT anonymous_id, min(moment)::TIMESTAMP AS session_start, max(moment)::TIMESTAMP AS session_end, count(*) AS events, sum(viewed)::BIGINT AS page_views, count(DISTINCT sent) AS sent_session_ids
FROM numbered GROUP BY anonymous_id, number
"""

USER_TRAIT_HISTORY_SQL = """
WITH once AS (SELECT * FROM identifies QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
states AS (
  SELECT user_id, received_at, message_id,
    last_value(context_traits.plan IGNORE NULLS) OVER w AS plan,
    last_value(context_traits.country IGNORE NULLS) OVER w AS country,
    last_value(context_traits.marketing_opt_in IGNORE NULLS) OVER w AS marketing_opt_in
  FROM once WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY received_at, message_id ROWS UNBOUNDED PRECEDING)
), instants AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY user_id, received_at ORDER BY message_id DESC) = 1),
changes AS (
  SELECT * FROM instants WINDOW w AS (PARTITION BY user_id ORDER BY received_at)
  QUALIFY row_number() OVER w = 1 OR (lag(plan) OVER w, lag(country) OVER w, lag(marketing_opt_in) OVER w) IS DISTINCT FROM (plan, country, marketing_opt_in)
)
SELECT user_id, received_at AS valid_from, lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS valid_to, plan, country, marketing_opt_in FROM changes
"""

SALES_REPORT_SQL = f"""
WITH once AS (
  SELECT * FROM order_completed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, message_id) = 1
), history AS ({USER_TRAIT_HISTORY_SQL}), sales AS (
  SELECT date_trunc('month', ({_TIME}))::DATE AS month, h.country, h.plan, coalesce(o.user_id, '') || '||' || lower(coalesce(o.email, '')) AS user_key,
    CASE WHEN regexp_full_match(trim(order_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity') THEN try_cast(trim(order_value) AS DOUBLE) END AS value
  FROM once o LEFT JOIN history h ON o.user_id = h.user_id AND h.valid_from <= o.received_at AND (h.valid_to IS NULL OR o.received_at < h.valid_to)
)
SELECT 3 - (grouping(month) + grouping(country) + grouping(plan)) AS level, month, country, plan, count(*) AS orders, count(DISTINCT user_key) AS buyers, sum(value) AS revenue
FROM sales GROUP BY ROLLUP (month, country, plan)
"""

SITE_SEARCH_SQL = f"""
WITH once AS (SELECT * FROM tracks QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
named AS (
  SELECT message_id, received_at, context_session_id AS session_id, {_TIME} AS moment, replace(lower(trim(event_name)), ' ', '_') AS name,
    CASE WHEN json_valid(properties) AND json_type(properties, '$.query') = 'VARCHAR'
      THEN nullif(regexp_replace(trim(lower(json_extract_string(properties, '$.query'))), ' +', ' ', 'g'), '') END AS query
  FROM once
), actions AS (
  SELECT * EXCLUDE query, CASE WHEN name = 'products_searched' THEN query END AS term FROM named
), followed AS (
  SELECT *, last_value(CASE WHEN term IS NOT NULL THEN message_id END IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY moment, received_at, message_id ROWS UNBOUNDED PRECEDING) AS search
  FROM actions WHERE session_id IS NOT NULL AND moment IS NOT NULL
), led AS (SELECT search, bool_or(name = 'product_viewed') AS viewed, bool_or(name = 'product_added') AS added FROM followed WHERE search IS NOT NULL GROUP BY search)
SELECT term, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(*) FILTER (viewed) AS viewed, count(*) FILTER (added) AS added
FROM actions LEFT JOIN led ON message_id = search WHERE term IS NOT NULL GROUP BY term
"""
