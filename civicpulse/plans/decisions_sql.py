"""DuckDB reference SQL for the decision jobs (cells, rules and audits)."""

from civicpulse.plans.reports_sql import PARSED_REPORTS_SQL

WINDOW_US = 600_000_000

# Every cell of timed reports with its six measures.
CELLS_CTE = f"""reports AS ({PARSED_REPORTS_SQL}),
timed AS (
  SELECT *, epoch_us(event_ts) AS ev_us, epoch_us(event_ts) // {WINDOW_US} * {WINDOW_US} AS ws_us
  FROM reports WHERE event_ts IS NOT NULL),
cells AS (
  SELECT make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + {WINDOW_US}) AS window_end,
    district, neighborhood, "type",
    count(*) FILTER (WHERE report_kind = 'new') AS new_count,
    count(*) FILTER (WHERE report_kind = 'end') AS end_count,
    make_timestamp(min(ev_us)) AS first_event_ts, make_timestamp(max(ev_us)) AS last_event_ts,
    avg(incident_lat) AS lat_avg, avg(incident_lon) AS lon_avg, count(*) AS reports
  FROM timed GROUP BY ws_us, district, neighborhood, "type"),
classified AS (
  SELECT *, CASE WHEN end_count >= 1 AND new_count = 0 THEN 'resolved_only'
                 WHEN end_count = 0 AND new_count >= 2 THEN 'consensus_new'
                 WHEN end_count = 0 AND new_count = 1 THEN 'unattended' END AS decision_reason
  FROM cells),
decisions AS (
  SELECT window_start, window_end, district, neighborhood, "type", new_count, end_count,
         first_event_ts, last_event_ts, lat_avg, lon_avg, decision_reason
  FROM classified WHERE decision_reason IS NOT NULL)"""

KEYS = 'window_start, district, neighborhood, "type"'


def _q(body: str) -> str:
    return f"WITH {CELLS_CTE}\n{body}"


AGG_ZONE_TYPE_WINDOW_SQL = _q("""SELECT window_start, window_end, district, neighborhood, "type",
  new_count, end_count, first_event_ts, last_event_ts, lat_avg, lon_avg FROM cells""")
AGG_KIND_COUNTS_SQL = _q(f"SELECT {KEYS}, new_count, end_count FROM cells")
AGG_EVENT_SPAN_SQL = _q(f"SELECT {KEYS}, first_event_ts, last_event_ts FROM cells")
AGG_CENTROID_SQL = _q(f"SELECT {KEYS}, lat_avg, lon_avg FROM cells")
WINDOW_TUMBLING_SQL = _q(f"""SELECT report_id, event_ts, make_timestamp(ws_us) AS window_start,
  make_timestamp(ws_us + {WINDOW_US}) AS window_end FROM timed""")
CLASSIFY_DECISION_SQL = _q(f"SELECT {KEYS}, new_count, end_count, decision_reason FROM classified")
FILTER_DECIDED_SQL = _q(f"""SELECT {KEYS}, new_count, end_count, decision_reason FROM classified
  WHERE decision_reason IS NOT NULL""")
PROJECT_DECISION_SQL = _q("SELECT * FROM decisions")
INCIDENT_DECISIONS_SQL = _q("SELECT * FROM decisions")

MIXED_CELLS_SQL = _q(f"""SELECT {KEYS}, new_count, end_count,
  CASE WHEN new_count >= 1 AND end_count >= 1 THEN 'mixed' ELSE 'no_known_kind' END AS drop_reason
FROM classified WHERE decision_reason IS NULL""")

DECISION_REASON_DAILY_COUNTS_SQL = _q("""SELECT CAST(window_start AS DATE) AS day, district,
  decision_reason, count(*) AS decisions, CAST(sum(new_count + end_count) AS BIGINT) AS reports,
  count(lat_avg) AS cells_with_coordinates
FROM decisions GROUP BY ALL""")

HOT_CELLS_TOPK_SQL = _q(f"""SELECT day, rank, {KEYS}, reports, new_count, end_count FROM (
  SELECT *, CAST(window_start AS DATE) AS day,
    CAST(row_number() OVER (PARTITION BY CAST(window_start AS DATE) ORDER BY reports DESC,
      window_start ASC NULLS FIRST, district ASC NULLS FIRST, neighborhood ASC NULLS FIRST,
      "type" ASC NULLS FIRST) AS INTEGER) AS rank
  FROM cells) WHERE rank <= 10""")

_CONSENSUS_NEW_ROWS = f"""consensus_rows AS (
  SELECT t.*, make_timestamp(t.ws_us) AS w, d.new_count AS d_new
  FROM timed t JOIN decisions d
    ON make_timestamp(t.ws_us) = d.window_start
   AND t.district IS NOT DISTINCT FROM d.district
   AND t.neighborhood IS NOT DISTINCT FROM d.neighborhood
   AND t."type" IS NOT DISTINCT FROM d."type"
  WHERE d.decision_reason = 'consensus_new' AND t.report_kind = 'new')"""

CONSENSUS_LATENCY_SQL = _q(f""", {_CONSENSUS_NEW_ROWS}
SELECT w AS window_start, district, neighborhood, "type",
  make_timestamp(min(ev_us)) AS first_new_ts, make_timestamp(second_us) AS second_new_ts,
  (second_us - min(ev_us)) / 1000000.0 AS seconds_to_consensus
FROM (SELECT *, list_sort(list(ev_us) OVER (PARTITION BY w, district, neighborhood, "type"))[2] AS second_us
      FROM consensus_rows)
GROUP BY w, district, neighborhood, "type", second_us""".replace("WITH ", "WITH ", 1))

SELF_CONSENSUS_CELLS_SQL = _q(f""", {_CONSENSUS_NEW_ROWS}
SELECT w AS window_start, district, neighborhood, "type", min(reporter_id) AS reporter_id,
  max(d_new) AS new_count, count(DISTINCT report_id) AS distinct_reports
FROM consensus_rows GROUP BY w, district, neighborhood, "type"
HAVING count(*) FILTER (WHERE reporter_id IS NULL) = 0 AND min(reporter_id) = max(reporter_id)""")

EVENT_ID_COLLISIONS_SQL = _q("""SELECT event_id, count(*) AS cells,
  array_to_string(list_sort(list(DISTINCT decision_reason)), ',') AS reasons
FROM (SELECT *, coalesce(district, '') || '_' || coalesce(neighborhood, '') || '_' || coalesce("type", '')
        || '_' || CAST(epoch_ms(window_start) AS VARCHAR) AS event_id FROM decisions)
GROUP BY event_id HAVING count(*) >= 2""")

BUSINESS_STATUS_SQL = _q(f"""SELECT {KEYS}, decision_reason,
  CASE WHEN decision_reason = 'resolved_only' OR (new_count = 0 AND end_count > 0) THEN 'closed'
       ELSE 'active' END AS status FROM decisions""")

DEFAULT_NULLS_SQL = _q(f"""SELECT {KEYS}, coalesce(district, '') AS district_out,
  coalesce(neighborhood, '') AS neighborhood_out, coalesce("type", '') AS type_out,
  coalesce(lat_avg, 0.0) AS lat_out, coalesce(lon_avg, 0.0) AS lon_out FROM decisions""")

DECISION_EVENT_ID_SQL = _q(f"""SELECT {KEYS}, coalesce(district, '') || '_' || coalesce(neighborhood, '')
  || '_' || coalesce("type", '') || '_' || CAST(epoch_ms(window_start) AS VARCHAR) AS event_id
FROM decisions""")

FORMAT_ISO_UTC_SQL = _q(f"""SELECT {KEYS}, strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS start_ts_utc,
  strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS end_ts_utc FROM decisions""")

DECISION_DESCRIPTION_SQL = _q(f"""SELECT {KEYS}, 'status=' ||
  CASE WHEN decision_reason = 'resolved_only' OR (new_count = 0 AND end_count > 0) THEN 'closed'
       ELSE 'active' END || '; rule=' || decision_reason || '; new=' || new_count || '; end=' || end_count
  || '; district=' || coalesce(district, '') || '; neighborhood=' || coalesce(neighborhood, '') AS description
FROM decisions""")

DUPLICATE_INFLATED_CONSENSUS_SQL = _q(f""", {_CONSENSUS_NEW_ROWS}
SELECT w AS window_start, district, neighborhood, "type", max(d_new) AS new_count,
  count(DISTINCT report_id) AS distinct_reports
FROM consensus_rows GROUP BY w, district, neighborhood, "type"
HAVING count(DISTINCT report_id) = 1 AND count(report_id) >= 2 AND count(report_id) = count(*)""")

# Without the bodies, which a test derives from those of the decisions.
DECISION_CLOSURES_SQL = _q(f"""SELECT d.window_start, d.district, d.neighborhood, d."type",
  coalesce(d.district, '') || '_' || coalesce(d.neighborhood, '') || '_' || coalesce(d."type", '')
    || '_' || CAST(epoch_ms(d.window_start) AS VARCHAR) AS event_id, min(e.event_ts) AS resolved_at
FROM decisions d JOIN timed e
  ON e.district IS NOT DISTINCT FROM d.district AND e.neighborhood IS NOT DISTINCT FROM d.neighborhood
 AND e."type" IS NOT DISTINCT FROM d."type" AND e.report_kind = 'end' AND e.event_ts >= d.window_end
WHERE d.decision_reason <> 'resolved_only' GROUP BY ALL""")

INCIDENT_MAP_TILES_SQL = _q("""SELECT CAST(zoom AS INTEGER) AS zoom,
  CAST(floor(pow(2, zoom) * (lon_avg + 180) / 360) AS INTEGER) AS x,
  CAST(floor(pow(2, zoom) * (1 - ln(tan(radians(lat_avg)) + 1 / cos(radians(lat_avg))) / pi()) / 2) AS INTEGER) AS y,
  "type", count(*) FILTER (WHERE decision_reason <> 'resolved_only') AS active,
  count(*) FILTER (WHERE decision_reason = 'resolved_only') AS closed, CAST(sum(new_count + end_count) AS BIGINT) AS reports
FROM decisions, range(19) AS levels(zoom)
WHERE lat_avg BETWEEN -85.0511 AND 85.0511 AND lon_avg >= -180 AND lon_avg < 180
GROUP BY ALL""")
