"""DuckDB reference SQL for the incident registry jobs.

Each key's reports are scanned in one ordered window here, the plain way to
state the registry rules; the Spark jobs split that scan into time chunks.
"""

from civicpulse.plans.reports_sql import PARSED_REPORTS_SQL

TRACK_CTE = f"""reports AS ({PARSED_REPORTS_SQL}),
r AS (SELECT * FROM reports WHERE report_kind IN ('new', 'end') AND event_ts IS NOT NULL),
o AS (
  SELECT *, lag(report_kind) OVER w AS prev_kind, row_number() OVER w AS pos
  FROM r WINDOW w AS (PARTITION BY district, neighborhood, "type"
                      ORDER BY event_ts, report_id NULLS FIRST, report_kind)),
p AS (
  SELECT *, report_kind = 'new' AND (prev_kind IS NULL OR prev_kind <> 'new') AS opens FROM o),
q AS (
  SELECT *, last_value(CASE WHEN opens THEN {{'id': report_id, 'ts': event_ts}} END IGNORE NULLS)
    OVER (PARTITION BY district, neighborhood, "type" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run
  FROM p),
tracked AS (
  SELECT report_id, event_ts, district, neighborhood, "type", report_kind,
    CASE WHEN report_kind = 'new' OR prev_kind = 'new' THEN run.id END AS tracked_id,
    CASE WHEN report_kind = 'new' OR prev_kind = 'new' THEN run.ts END AS opened_at,
    report_kind = 'end' AND (prev_kind IS NULL OR prev_kind <> 'new') AS is_orphan
  FROM q)"""

TRACK_INCIDENTS_SQL = f"""WITH {TRACK_CTE}
SELECT report_id, event_ts, district, neighborhood, "type", report_kind, tracked_id, is_orphan FROM tracked"""

OPEN_INCIDENTS_SQL = f"""WITH {TRACK_CTE}
SELECT district, neighborhood, "type", incident_id, event_ts AS last_event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY district, neighborhood, "type"
    ORDER BY event_ts DESC, report_id DESC NULLS LAST, report_kind DESC) AS back
  FROM r) WHERE back = 1 AND report_kind = 'new'"""

INCIDENT_LIFECYCLE_SQL = f"""WITH {TRACK_CTE}
SELECT district, neighborhood, "type", tracked_id, opened_at,
  max(event_ts) FILTER (WHERE report_kind = 'end') AS closed_at,
  count(*) FILTER (WHERE report_kind = 'new') AS new_reports,
  (epoch_us(max(event_ts) FILTER (WHERE report_kind = 'end')) - epoch_us(opened_at)) / 1000000.0
    AS duration_seconds
FROM tracked WHERE NOT is_orphan
GROUP BY district, neighborhood, "type", tracked_id, opened_at"""

ORPHAN_END_REPORTS_SQL = f"""WITH {TRACK_CTE}
SELECT CAST(event_ts AS DATE) AS day, district, neighborhood, "type", count(*) AS orphans,
  min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM tracked WHERE is_orphan GROUP BY ALL"""

# The registry as reports arrive: by 30-second interval of broker time, then in report order.
TRACK_INCIDENTS_STREAM_SQL = f"""WITH reports AS ({PARSED_REPORTS_SQL}),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY epoch_us(kafka_ts) // 30000000) - 1 AS batch_id FROM reports),
o AS (
  SELECT *, lag(report_kind) OVER w AS prev_kind, row_number() OVER w AS pos
  FROM numbered WHERE report_kind IN ('new', 'end') AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY district, neighborhood, "type"
               ORDER BY batch_id, event_ts, report_id NULLS FIRST, report_kind)),
q AS (
  SELECT *, last_value(CASE WHEN report_kind = 'new' AND prev_kind IS DISTINCT FROM 'new' THEN {{'id': report_id}} END IGNORE NULLS)
    OVER (PARTITION BY district, neighborhood, "type" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT batch_id, report_id, event_ts, district, neighborhood, "type", report_kind,
  CASE WHEN report_kind = 'new' OR prev_kind = 'new' THEN run.id END AS tracked_id,
  report_kind = 'end' AND prev_kind IS DISTINCT FROM 'new' AS is_orphan FROM q"""

REPLACED_INCIDENTS_SQL = f"""WITH reports AS ({PARSED_REPORTS_SQL}),
o AS (
  SELECT *, lag(report_kind) OVER w AS prev_kind, row_number() OVER w AS pos
  FROM reports WHERE report_kind IN ('new', 'end') AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY district, neighborhood, "type"
               ORDER BY event_ts, report_id NULLS FIRST, report_kind, incident_id NULLS FIRST)),
n AS (
  SELECT *, report_kind = 'new' AND incident_id IS NOT NULL
    AND row_number() OVER (PARTITION BY district, neighborhood, "type", incident_id ORDER BY pos) = 1 AS unknown FROM o),
p AS (SELECT *, report_kind = 'new' AND (unknown OR prev_kind IS DISTINCT FROM 'new') AS opens FROM n),
q AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY district, neighborhood, "type" ORDER BY pos) AS number FROM p),
incidents AS (
  SELECT district, neighborhood, "type", number, first(report_id) FILTER (WHERE opens) AS tracked_id,
    min(event_ts) FILTER (WHERE opens) AS opened_at, count(*) FILTER (WHERE report_kind = 'new') AS new_reports
  FROM q GROUP BY ALL)
SELECT i.district, i.neighborhood, i."type", i.tracked_id, i.opened_at, i.new_reports,
  r.report_id AS replaced_by, r.event_ts AS replaced_at
FROM incidents i JOIN q r ON r.opens AND r.prev_kind = 'new' AND r.number = i.number + 1
  AND r.district IS NOT DISTINCT FROM i.district AND r.neighborhood IS NOT DISTINCT FROM i.neighborhood
  AND r."type" IS NOT DISTINCT FROM i."type" """
