"""DuckDB reference SQL for the decision-log jobs."""

# A file's content is its lines in order; a replay repeats the content of an
# earlier file (by modification time, then path) of the same run folder.
REPLAYED_BATCH_FILES_SQL = """
WITH files AS (
  SELECT file_path, regexp_extract(file_path, '^(.*)/', 1) AS run, any_value(file_modified) AS fm,
    count(*) AS lines, string_agg(value, chr(10) ORDER BY line_no) AS content
  FROM decision_files GROUP BY file_path),
ranked AS (
  SELECT *, row_number() OVER w AS rn, first_value(file_path) OVER w AS original_path
  FROM files WINDOW w AS (PARTITION BY run, content ORDER BY fm, file_path
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT file_path, original_path, lines FROM ranked WHERE rn > 1"""
