"""DuckDB reference SQL for the report jobs, over the stored tables.

``PARSED_REPORTS_SQL`` restates the report parse (JSON fields, typed values,
event time) in DuckDB so that each job's result can be checked against an
independent engine. The other constants build on it.
"""

ISO_DATETIME_RE = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?(Z|[+-]\d{2}:\d{2})?$"
)


def _text_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    return (f"CASE WHEN is_obj THEN CASE json_type(j, {path}) "
            f"WHEN 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END END AS \"{name}\"")


def _double_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    return (f"CASE WHEN is_obj AND json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END AS \"{name}\"")


_TEXT = ["report_id", "report_kind", "incident_id", "type", "title", "description",
         "district", "neighborhood"]
_DOUBLE = ["incident_lat", "incident_lon", "lat", "lon"]
_TEXT2 = ["reported_at", "status", "ended_at", "source"]

_FIELDS = ",\n      ".join(
    [_text_field(n) for n in _TEXT] + [_double_field(n) for n in _DOUBLE]
    + [_text_field(n) for n in _TEXT2]
    + ["CASE WHEN is_obj AND json_type(j, '$.reporter') = 'OBJECT' THEN "
       "CASE json_type(j, '$.reporter.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.reporter.id') "
       "WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.reporter.id') AS VARCHAR) END END AS reporter_id",
       "(is_obj AND json_type(j, '$.reporter') = 'OBJECT') AS has_reporter"]
)

# One row per stored record: position, broker time, decoded text, whether the
# parse yields a report at all (report_present), and the 17 fields flattened
# (reporter as reporter_id plus has_reporter).
PARSED_REPORTS_SQL = f"""
SELECT *,
  CASE WHEN regexp_full_match(reported_at, '{ISO_DATETIME_RE}') THEN
    make_timestamp(epoch_us(try_strptime(
      regexp_extract(reported_at, '{ISO_DATETIME_RE}', 1) || ' ' ||
      coalesce(nullif(regexp_extract(reported_at, '{ISO_DATETIME_RE}', 2), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract(reported_at, '{ISO_DATETIME_RE}', 3), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract(reported_at, '{ISO_DATETIME_RE}', 4), ''), '00') || '.' ||
      rpad(substr(regexp_extract(reported_at, '{ISO_DATETIME_RE}', 5), 1, 6), 6, '0') ||
      CASE regexp_extract(reported_at, '{ISO_DATETIME_RE}', 6)
        WHEN '' THEN '-04:00' WHEN 'Z' THEN '+00:00'
        ELSE regexp_extract(reported_at, '{ISO_DATETIME_RE}', 6) END,
      '%Y-%m-%d %H:%M:%S.%f%z')))
  END AS event_ts
FROM (
  SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS kafka_ts, key, value, raw,
      report_present, is_obj,
      {_FIELDS}
  FROM (
    SELECT *,
      (raw IS NOT NULL AND NOT regexp_full_match(raw, '\\s*')) AS report_present,
      coalesce(json_type(j) = 'OBJECT', false) AS is_obj
    FROM (SELECT *, decode(value) AS raw,
                 CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
          FROM report_messages)
  )
)
"""


def _with_reports(body: str) -> str:
    return f"WITH reports AS ({PARSED_REPORTS_SQL})\n{body}"


# Shared SQL snippets: UTC day and hour of a naive UTC timestamp, lag in seconds.
def utc_day_sql(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


def utc_hour_sql(ts: str) -> str:
    return f"date_trunc('hour', {ts})"


PARSE_EVENT_TIME_SQL = _with_reports("SELECT report_id, reported_at, event_ts FROM reports")

FLAG_REPORT_KIND_SQL = _with_reports("""
SELECT report_id, report_kind,
       CASE WHEN report_kind = 'new' THEN 1 ELSE 0 END AS is_new,
       CASE WHEN report_kind = 'end' THEN 1 ELSE 0 END AS is_end
FROM reports""")

DECODE_ENVELOPE_SQL = _with_reports(
    'SELECT topic, "partition", "offset", raw AS json, kafka_ts FROM reports')

UNPARSEABLE_REPORTS_SQL = _with_reports("""
SELECT topic, "partition", "offset", kafka_ts, reason FROM (
  SELECT *, CASE
    WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
    WHEN NOT report_present OR coalesce(report_id, report_kind, incident_id, "type", title, description,
         district, neighborhood, reported_at, status, ended_at, source) IS NULL
         AND incident_lat IS NULL AND incident_lon IS NULL AND lat IS NULL AND lon IS NULL
         AND NOT has_reporter THEN 'bad_json'
    WHEN event_ts IS NULL THEN 'bad_time' END AS reason
  FROM reports) WHERE reason IS NOT NULL""")

DERIVE_REPORT_LABELS_SQL = _with_reports("""
SELECT report_id,
  CASE WHEN report_kind = 'new' THEN 'Reporte de ' || "type" ELSE 'Cierre de ' || "type" END AS title,
  CASE WHEN report_kind = 'new' THEN 'Ciudadano ' || n || ' reporta ' || "type"
       ELSE 'Ciudadano ' || n || ' indica fin de ' || "type" END AS description,
  CASE WHEN report_kind = 'new' THEN 'open' ELSE 'ended' END AS status,
  'cit-' || CASE WHEN length(n) >= 4 THEN n ELSE lpad(n, 4, '0') END AS reporter_id
FROM (
  SELECT *, regexp_replace(regexp_extract(reporter_id, '^cit-([0-9]+)$', 1), '^0+([0-9])', '\\1') AS n
  FROM reports
  WHERE report_kind IN ('new', 'end') AND "type" IS NOT NULL
    AND regexp_full_match(reporter_id, 'cit-[0-9]+'))""")

DUPLICATE_REPORT_AUDIT_SQL = _with_reports("""
SELECT report_id, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
FROM reports WHERE report_id IS NOT NULL
GROUP BY report_id HAVING count(*) > 1""")

INCIDENT_ID_CONFLICTS_SQL = _with_reports("""
SELECT incident_id,
  count(DISTINCT [district, neighborhood, "type"]) AS triples,
  count(*) AS reports,
  count(*) FILTER (WHERE key IS NULL OR decode(key) <> incident_id) AS key_mismatches
FROM reports WHERE incident_id IS NOT NULL
GROUP BY incident_id HAVING count(DISTINCT [district, neighborhood, "type"]) > 1""")

REPORTER_ACTIVITY_SQL = _with_reports("""
SELECT reporter_id, count(*) AS reports,
  count(*) FILTER (WHERE report_kind = 'new') AS new_reports,
  count(*) FILTER (WHERE report_kind = 'end') AS end_reports,
  count(DISTINCT report_id) AS distinct_reports,
  count(DISTINCT CAST(event_ts AS DATE)) AS active_days,
  min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM reports WHERE reporter_id IS NOT NULL GROUP BY reporter_id""")

TYPE_HOURLY_REPORT_COUNTS_SQL = _with_reports("""
SELECT date_trunc('hour', event_ts) AS hour, district, "type", count(*) AS reports,
  count(*) FILTER (WHERE report_kind = 'new') AS new_reports,
  count(*) FILTER (WHERE report_kind = 'end') AS end_reports,
  count(*) FILTER (WHERE report_kind IS NULL OR report_kind NOT IN ('new', 'end')) AS other_reports
FROM reports WHERE event_ts IS NOT NULL GROUP BY ALL""")

SOURCE_CHANNEL_DAILY_COUNTS_SQL = _with_reports("""
SELECT CAST(kafka_ts AS DATE) AS day, source, count(*) AS reports,
  count(*) FILTER (WHERE event_ts IS NOT NULL) AS timed,
  count(*) FILTER (WHERE event_ts IS NOT NULL AND report_kind IN ('new', 'end')) AS usable
FROM reports WHERE report_present GROUP BY ALL""")

LATE_ARRIVAL_PROFILE_SQL = _with_reports("""
SELECT date_trunc('hour', event_ts) AS hour,
  CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 10 THEN 'under_10s' WHEN lag < 60 THEN 'under_1m'
       WHEN lag < 900 THEN 'under_15m' WHEN lag < 3600 THEN 'under_1h' ELSE 'over_1h' END AS bucket,
  count(*) AS reports, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1000000.0 AS lag
      FROM reports WHERE event_ts IS NOT NULL)
GROUP BY ALL""")

UNKNOWN_REPORT_KEYS_SQL = _with_reports("""
SELECT key_name, count(*) AS records, min(kafka_ts) AS first_kafka_ts FROM (
  SELECT DISTINCT "partition", "offset", topic, rn, kafka_ts, unnest(json_keys(j)) AS key_name
  FROM (SELECT *, CASE WHEN is_obj THEN CAST(raw AS JSON) END AS j,
               row_number() OVER () AS rn FROM reports) WHERE j IS NOT NULL)
WHERE key_name NOT IN ('report_id', 'report_kind', 'incident_id', 'type', 'title', 'description',
  'district', 'neighborhood', 'incident_lat', 'incident_lon', 'lat', 'lon', 'reported_at', 'status',
  'ended_at', 'source', 'reporter')
GROUP BY key_name""")

NAME_VARIANT_AUDIT_SQL = _with_reports("""
SELECT field, normal_form, count(*) AS spellings, sum(n) AS reports FROM (
  SELECT field, raw, lower(trim(nfc_normalize(raw))) AS normal_form, count(*) AS n FROM (
    SELECT 'district' AS field, district AS raw FROM reports WHERE report_present
    UNION ALL SELECT 'neighborhood', neighborhood FROM reports WHERE report_present
    UNION ALL SELECT 'type', "type" FROM reports WHERE report_present)
  WHERE raw IS NOT NULL GROUP BY field, raw)
GROUP BY field, normal_form HAVING count(*) >= 2""")

# The topic read as a stream returns every stored record once, unchanged.
SOURCE_REPORT_STREAM_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM report_messages"""

_SPELLING = """
  (SELECT spelling FROM spellings s WHERE s.field = '{0}' AND s.raw = k."{0}") AS "{0}\""""

# Each report once, by its earliest record, with names in the commonest spelling of their normal form.
REPORT_TABLE_LOAD_SQL = _with_reports(f""", kept AS (
  SELECT * FROM reports WHERE event_ts IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY report_id, CASE WHEN report_id IS NULL THEN {{'t': topic, 'p': "partition", 'o': "offset"}} END
    ORDER BY kafka_ts, topic, "partition", "offset") = 1),
names AS (
  SELECT field, raw, lower(trim(nfc_normalize(raw))) AS form, count(*) AS n FROM (
    SELECT 'district' AS field, district AS raw FROM kept
    UNION ALL SELECT 'neighborhood', neighborhood FROM kept
    UNION ALL SELECT 'type', "type" FROM kept)
  WHERE raw IS NOT NULL GROUP BY field, raw),
spellings AS (
  SELECT field, raw, first_value(raw) OVER (PARTITION BY field, form ORDER BY n DESC, raw) AS spelling FROM names)
SELECT topic, "partition", "offset", event_ts, CAST(event_ts AS DATE) AS day, report_id, report_kind, incident_id,{_SPELLING.format("type")},
  title, description,{_SPELLING.format("district")},{_SPELLING.format("neighborhood")},
  incident_lat, incident_lon, lat, lon, reported_at, status, ended_at, source,
  CASE WHEN has_reporter THEN {{'id': reporter_id}} END AS reporter, kafka_ts
FROM kept k""").replace(")\n, kept AS", "), kept AS")
