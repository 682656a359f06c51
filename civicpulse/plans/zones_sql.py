"""DuckDB reference SQL for the zone catalog jobs."""

from civicpulse.plans.decisions_sql import CELLS_CTE
from civicpulse.plans.reports_sql import PARSED_REPORTS_SQL

_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_FIELDS = "string_split(regexp_replace(value, ',+$', ''), ',')"

FILTER_ZONE_LINES_SQL = f"""
SELECT file_name, line_no, value FROM zone_lines
WHERE NOT ({_TRIM.format('value')} = ''
  OR (line_no = 1 AND starts_with(lower({_TRIM.format('value')}), 'distrito,'))
  OR len({_FIELDS}) < 6)"""

ZONE_CATALOG_LOAD_SQL = f"""
SELECT {_TRIM.format('f[1]')} AS district, {_TRIM.format('f[2]')} AS neighborhood,
  CAST({_TRIM.format('f[3]')} AS DOUBLE) AS lat_min, CAST({_TRIM.format('f[4]')} AS DOUBLE) AS lat_max,
  CAST({_TRIM.format('f[5]')} AS DOUBLE) AS lon_min, CAST({_TRIM.format('f[6]')} AS DOUBLE) AS lon_max
FROM (SELECT {_FIELDS} AS f FROM ({FILTER_ZONE_LINES_SQL}))"""

_ZONES = f"zones AS (SELECT DISTINCT * FROM ({ZONE_CATALOG_LOAD_SQL}))"
_POINTS = f"""reports AS ({PARSED_REPORTS_SQL}),
points AS (SELECT * FROM reports WHERE incident_lat IS NOT NULL AND incident_lon IS NOT NULL)"""
_INSIDE = "z.lat_min <= p.incident_lat AND p.incident_lat <= z.lat_max " \
          "AND z.lon_min <= p.incident_lon AND p.incident_lon <= z.lon_max"

REPORTS_OUTSIDE_ZONE_SQL = f"""WITH {_ZONES}, {_POINTS}
SELECT "partition", "offset", report_id, district, neighborhood, incident_lat, incident_lon
FROM points p
WHERE EXISTS (SELECT 1 FROM zones z WHERE z.district = p.district AND z.neighborhood = p.neighborhood)
  AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.district = p.district
                  AND z.neighborhood = p.neighborhood AND {_INSIDE})"""

LOCATE_ZONE_BY_COORDINATES_SQL = f"""WITH {_ZONES}, {_POINTS}
SELECT p."partition", p."offset", p.report_id, p.incident_lat, p.incident_lon,
  z.district AS zone_district, z.neighborhood AS zone_neighborhood,
  coalesce(z.district = p.district AND z.neighborhood = p.neighborhood, false) AS matches_named
FROM points p LEFT JOIN zones z ON {_INSIDE}"""

UNKNOWN_ZONE_REPORTS_SQL = f"""WITH {_ZONES}, reports AS ({PARSED_REPORTS_SQL})
SELECT district, neighborhood, count(*) AS reports,
  count(*) FILTER (WHERE event_ts IS NOT NULL) AS timed_reports
FROM reports r WHERE report_present
  AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.district IS NOT DISTINCT FROM r.district
                  AND z.neighborhood IS NOT DISTINCT FROM r.neighborhood)
GROUP BY district, neighborhood"""

ZONE_DECISION_COVERAGE_SQL = f"""WITH {CELLS_CTE}, {_ZONES}
SELECT z.district, z.neighborhood,
  count(d.decision_reason) FILTER (WHERE d.decision_reason = 'unattended') AS unattended,
  count(d.decision_reason) FILTER (WHERE d.decision_reason = 'consensus_new') AS consensus_new,
  count(d.decision_reason) FILTER (WHERE d.decision_reason = 'resolved_only') AS resolved_only
FROM (SELECT DISTINCT district, neighborhood FROM zones) z
LEFT JOIN decisions d ON d.district = z.district AND d.neighborhood = z.neighborhood
GROUP BY z.district, z.neighborhood"""

ZONE_CATALOG_OVERLAPS_SQL = f"""WITH {_ZONES}
SELECT a.district AS district_a, a.neighborhood AS neighborhood_a,
  b.district AS district_b, b.neighborhood AS neighborhood_b,
  a.district = b.district AND a.neighborhood = b.neighborhood AS same_name
FROM zones a JOIN zones b
  ON (a.district, a.neighborhood, a.lat_min, a.lat_max, a.lon_min, a.lon_max)
   < (b.district, b.neighborhood, b.lat_min, b.lat_max, b.lon_min, b.lon_max)
WHERE (greatest(a.lat_min, b.lat_min) <= least(a.lat_max, b.lat_max)
       AND greatest(a.lon_min, b.lon_min) <= least(a.lon_max, b.lon_max))
   OR (a.district = b.district AND a.neighborhood = b.neighborhood)"""

ZONE_ASSIGNMENT_REPAIR_SQL = f"""WITH {_ZONES}, {_POINTS},
unknown AS (
  SELECT * FROM points p WHERE NOT EXISTS (
    SELECT 1 FROM zones z WHERE z.district = p.district AND z.neighborhood = p.neighborhood)),
hits AS (
  SELECT p.topic, p."partition", p."offset", p.report_id, p.district, p.neighborhood,
    z.district AS zd, z.neighborhood AS zn
  FROM unknown p JOIN zones z ON {_INSIDE})
SELECT topic, "partition", "offset", report_id, district, neighborhood,
  min(zd) AS suggested_district, min(zn) AS suggested_neighborhood
FROM hits
GROUP BY topic, "partition", "offset", report_id, district, neighborhood
HAVING count(DISTINCT [zd, zn]) = 1"""
