"""DuckDB reference SQL for the decision stream's update log and its traces."""

from civicpulse.plans.reports_sql import PARSED_REPORTS_SQL

TRIGGER_US = 30_000_000


def _log_cte(window_us: int = 600_000_000, delay_minutes: int = 15) -> str:
    return f"""reports AS ({PARSED_REPORTS_SQL}),
rec AS (SELECT *, epoch_us(kafka_ts) // {TRIGGER_US} AS iv FROM reports),
ivs AS (SELECT iv, count(*) AS rows, max(event_ts) AS bmax FROM rec GROUP BY iv),
st AS (SELECT iv, row_number() OVER (ORDER BY iv) - 1 AS batch_id, rows,
         max(bmax) OVER (ORDER BY iv ROWS UNBOUNDED PRECEDING) AS m FROM ivs),
stats AS (SELECT *, lag(m, 1) OVER (ORDER BY iv) - INTERVAL {delay_minutes} MINUTE AS watermark,
                 lag(m, 2) OVER (ORDER BY iv) - INTERVAL {delay_minutes} MINUTE AS thr FROM st),
timed AS (
  SELECT rec.*, stats.batch_id, stats.thr,
    epoch_us(event_ts) // {window_us} * {window_us} AS ws_us
  FROM rec JOIN stats USING (iv) WHERE event_ts IS NOT NULL),
flagged AS (
  SELECT *, make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + {window_us}) AS window_end,
    coalesce(make_timestamp(ws_us + {window_us}) <= thr, false) AS is_late FROM timed),
part AS (
  SELECT batch_id, window_start, any_value(window_end) AS window_end, district, neighborhood, "type",
    count(*) FILTER (WHERE report_kind = 'new') AS b_new,
    count(*) FILTER (WHERE report_kind = 'end') AS b_end,
    min(event_ts) AS b_first, max(event_ts) AS b_last,
    sum(incident_lat) AS b_lat, count(incident_lat) AS n_lat,
    sum(incident_lon) AS b_lon, count(incident_lon) AS n_lon
  FROM flagged WHERE NOT is_late GROUP BY batch_id, window_start, district, neighborhood, "type"),
cum AS (
  SELECT batch_id, window_start, window_end, district, neighborhood, "type",
    CAST(sum(b_new) OVER w AS BIGINT) AS new_count, CAST(sum(b_end) OVER w AS BIGINT) AS end_count,
    min(b_first) OVER w AS first_event_ts, max(b_last) OVER w AS last_event_ts,
    sum(b_lat) OVER w / nullif(sum(n_lat) OVER w, 0) AS lat_avg,
    sum(b_lon) OVER w / nullif(sum(n_lon) OVER w, 0) AS lon_avg
  FROM part
  WINDOW w AS (PARTITION BY window_start, district, neighborhood, "type" ORDER BY batch_id
               ROWS UNBOUNDED PRECEDING)),
log AS (
  SELECT batch_id, window_start, window_end, district, neighborhood, "type", new_count, end_count,
    first_event_ts, last_event_ts, lat_avg, lon_avg,
    CASE WHEN end_count >= 1 AND new_count = 0 THEN 'resolved_only'
         WHEN end_count = 0 AND new_count >= 2 THEN 'consensus_new'
         WHEN end_count = 0 AND new_count = 1 THEN 'unattended' END AS decision_reason
  FROM cum)"""


LOG_CTE = _log_cte()

DECISION_UPDATE_LOG_SQL = f"WITH {LOG_CTE}\nSELECT * FROM log WHERE decision_reason IS NOT NULL"

DECISION_CHANGE_FEED_SQL = f"""WITH {LOG_CTE},
changes AS (
  SELECT *, lag(decision_reason) OVER (PARTITION BY window_start, district, neighborhood, "type" ORDER BY batch_id) AS before
  FROM log)
SELECT batch_id, CASE WHEN decision_reason IS NULL THEN 'delete' WHEN before IS NULL THEN 'insert' ELSE 'update' END AS op,
  * EXCLUDE (batch_id, before)
FROM changes WHERE decision_reason IS NOT NULL OR before IS NOT NULL"""

STREAM_WATERMARK_SQL = f"WITH {LOG_CTE}\nSELECT batch_id, rows, m AS max_event_ts, watermark FROM stats"

STREAM_LATE_DATA_SQL = f"""WITH {LOG_CTE}
SELECT batch_id, topic, "partition", "offset", report_id, event_ts, window_end, thr AS threshold
FROM flagged WHERE is_late"""

AGG_BATCH_ROW_COUNT_SQL = f"""WITH {LOG_CTE}
SELECT batch_id, count(*) AS rows FROM log WHERE decision_reason IS NOT NULL GROUP BY batch_id"""

_CELL_CTE = """last_logged AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, district, neighborhood, "type"
                                              ORDER BY batch_id DESC) AS back
                 FROM log WHERE decision_reason IS NOT NULL) WHERE back = 1),
cells AS (
  SELECT window_start, district, neighborhood, "type",
    count(*) FILTER (WHERE report_kind = 'new') AS new_count,
    count(*) FILTER (WHERE report_kind = 'end') AS end_count
  FROM flagged GROUP BY window_start, district, neighborhood, "type"),
batch AS (
  SELECT *, CASE WHEN end_count >= 1 AND new_count = 0 THEN 'resolved_only'
                 WHEN end_count = 0 AND new_count >= 2 THEN 'consensus_new'
                 WHEN end_count = 0 AND new_count = 1 THEN 'unattended' END AS reason FROM cells)"""

_STALE = """SELECT l.window_start, l.district, l.neighborhood, l."type",
  l.decision_reason AS logged_reason, l.new_count AS logged_new, l.end_count AS logged_end,
  b.reason AS batch_reason, b.new_count AS batch_new, b.end_count AS batch_end
FROM last_logged l LEFT JOIN batch b
  ON l.window_start = b.window_start AND l.district IS NOT DISTINCT FROM b.district
 AND l.neighborhood IS NOT DISTINCT FROM b.neighborhood AND l."type" IS NOT DISTINCT FROM b."type"
WHERE l.decision_reason IS DISTINCT FROM b.reason OR l.new_count IS DISTINCT FROM b.new_count
   OR l.end_count IS DISTINCT FROM b.end_count"""

STALE_STREAM_DECISIONS_SQL = f"WITH {LOG_CTE},\n{_CELL_CTE}\n{_STALE}"


def _setting_sql(window_minutes: int, delay_minutes: int) -> str:
    return f"""SELECT {window_minutes} AS window_minutes, {delay_minutes} AS watermark_minutes, * FROM (
WITH {_log_cte(window_minutes * 60_000_000, delay_minutes)},
{_CELL_CTE}
SELECT (SELECT count(*) FROM flagged WHERE is_late) AS late_reports,
  (SELECT count(*) FROM log WHERE decision_reason IS NOT NULL) AS decision_rows,
  (SELECT count(*) FROM last_logged) AS decisions, (SELECT count(*) FROM ({_STALE})) AS stale_decisions)"""


STREAM_SETTING_COMPARISON_SQL = "\nUNION ALL\n".join(_setting_sql(w, d) for w in (5, 10) for d in (10, 15))
