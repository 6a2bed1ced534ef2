"""DuckDB SQL for the log jobs, over views named like the tables.

``PARSED_LOG_CTE`` states the payload rules in SQL: one row per distinct seq,
``valid`` when the payload is one JSON object (unquoted field names accepted),
and the four event fields as text.
"""

PARSED_LOG_CTE = r"""
msgs AS (
  SELECT seq, any_value(arrival_ts) AS arrival_ts, any_value(value) AS value
  FROM app_log GROUP BY seq
), fixed AS (
  SELECT seq, arrival_ts, value,
         CASE WHEN json_valid(value) THEN value
              ELSE regexp_replace(value, '([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:', '\1"\2":', 'g')
         END AS doc
  FROM msgs
), checked AS (
  SELECT seq, arrival_ts, value, doc,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS valid
  FROM fixed
), objects AS (
  SELECT *, CASE WHEN valid THEN doc END AS obj FROM checked
), parsed AS (
  SELECT seq, arrival_ts, value, valid,
         json_extract_string(obj, '$.phone_udid') AS phone_udid,
         json_extract_string(obj, '$.appkey') AS appkey,
         json_extract_string(obj, '$.cpid') AS cpid,
         json_extract_string(obj, '$.phone_softversion') AS phone_softversion
  FROM objects
), events AS (
  SELECT seq, arrival_ts, phone_udid, appkey, appkey AS app_name, cpid, phone_softversion
  FROM parsed WHERE valid
), first_seen AS (
  SELECT phone_udid, appkey, app_name, cpid, phone_softversion, arrival_ts, seq
  FROM events
  QUALIFY row_number() OVER (PARTITION BY phone_udid, appkey ORDER BY arrival_ts, seq) = 1
), known AS (
  SELECT * FROM first_seen
  WHERE NOT coalesce(contains(appkey, '未知应用') OR contains(cpid, '未知应用')
                     OR contains(phone_softversion, '未知应用'), false)
), fresh AS (
  SELECT f.* FROM first_seen f
  WHERE NOT EXISTS (SELECT 1 FROM seen_identities r
                    WHERE r.phone_udid IS NOT DISTINCT FROM f.phone_udid
                      AND r.appkey IS NOT DISTINCT FROM f.appkey)
), fresh_known AS (
  SELECT * FROM fresh
  WHERE NOT coalesce(contains(appkey, '未知应用') OR contains(cpid, '未知应用')
                     OR contains(phone_softversion, '未知应用'), false)
), statuses AS (
  SELECT p.seq, p.arrival_ts,
         CASE WHEN NOT p.valid THEN 'error'
              WHEN n.seq IS NOT NULL THEN 'new' ELSE 'returning' END AS status,
         p.phone_udid, p.appkey, p.appkey AS app_name, p.cpid, p.phone_softversion
  FROM parsed p LEFT JOIN fresh n ON n.seq = p.seq
)"""


def interval_cte(name: str, source: str) -> str:
    """SQL CTE counting rows of ``source`` per dimensions and 10-minute window."""
    return f"""
{name} AS (
  SELECT appkey, app_name, cpid, phone_softversion,
         strftime(make_timestamp((epoch_us(arrival_ts) // 600000000) * 600000000), '%Y%m%d%H%M') AS start_minute,
         strftime(make_timestamp((epoch_us(arrival_ts) // 600000000) * 600000000 + 540000000), '%Y%m%d%H%M') AS end_minute,
         count(*) AS new_users
  FROM {source}
  GROUP BY ALL
)"""


def with_log(*ctes: str) -> str:
    return "WITH " + ",".join((PARSED_LOG_CTE, *ctes))
