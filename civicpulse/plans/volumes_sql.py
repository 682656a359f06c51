"""DuckDB reference SQL for the jobs on report volumes."""

from civicpulse.plans.reports_sql import PARSED_REPORTS_SQL

REPORT_SURGE_ALERTS_SQL = f"""WITH reports AS ({PARSED_REPORTS_SQL}),
counts AS (
  SELECT make_timestamp(epoch_us(event_ts) // 3600000000 * 3600000000) AS hour, district, "type",
    count(DISTINCT report_id) AS reports
  FROM reports WHERE report_kind = 'new' AND event_ts IS NOT NULL AND report_id IS NOT NULL GROUP BY ALL),
days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS number FROM (SELECT DISTINCT CAST(hour AS DATE) AS day FROM counts)),
timed AS (SELECT c.*, d.number FROM counts c JOIN days d ON CAST(c.hour AS DATE) = d.day),
usual AS (
  SELECT c.hour, c.district, c."type", c.reports, coalesce(sum(p.reports), 0) / 7.0 AS expected
  FROM timed c LEFT JOIN timed p
    ON p.district IS NOT DISTINCT FROM c.district AND p."type" IS NOT DISTINCT FROM c."type"
   AND hour(p.hour) = hour(c.hour) AND p.number BETWEEN c.number - 7 AND c.number - 1
  WHERE c.number > 7 GROUP BY ALL)
SELECT *, (reports - expected) / sqrt(expected + 1) AS score FROM usual
WHERE (reports - expected) / sqrt(expected + 1) >= 3"""
