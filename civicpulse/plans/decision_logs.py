"""Jobs over the stored decision CSV logs of earlier stream runs.

The logs are append-only: a cell reappears with rising counts, stale rows are
never retracted, and a restart can write a micro-batch twice. These jobs read
the logs back, find replayed files, merge all runs into one current row per
event id (as the receiver upserts them), and trace how each cell's decision
evolved.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.decisions import decision_event_id
from civicpulse.plans.inputs import DECISION_LOG_TABLE
from civicpulse.plans.payloads import payloads_of
from civicpulse.schemas import CELL_KEYS, DECISION_COLUMNS
from civicpulse.settings import DEFAULT_CITY
from civicpulse.sources.decision_logs import parse_decision_lines
from civicpulse.sources.tables import read_table


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DECISION_LOG_TABLE)


def decision_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed decision rows of every data line, with file, run and line number."""
    return parse_decision_lines(log_lines(spark, tables_dir))


def replayed_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier file of the same run.

    Files are grouped by an order-sensitive fingerprint of their lines (XOR of
    per-line hashes that include the line number, plus the line count), so no
    file's text is ever assembled in one place. Each candidate is then checked
    line by line against the earliest file of its group, so a hash collision
    cannot produce a false replay.
    """
    with_run = lines.withColumn("run", F.regexp_extract("file_path", r"^(.*)/", 1))
    files = with_run.groupBy("run", "file_path", "file_modified").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "value")).alias("h1"),
        F.bit_xor(F.xxhash64("value", "line_no")).alias("h2"),
    )
    group = Window.partitionBy("run", "lines", "h1", "h2").orderBy("file_modified", "file_path")
    ranked = files.withColumn("rank", F.row_number().over(group)) \
                  .withColumn("original_path", F.first("file_path").over(group))
    candidates = ranked.where(F.col("rank") > 1).select("file_path", "original_path", "lines")
    # Exact check: every line of the candidate equals the original's line.
    cand_lines = candidates.join(lines.select("file_path", "line_no", "value"), "file_path")
    orig_lines = lines.select(F.col("file_path").alias("original_path"), "line_no",
                              F.col("value").alias("original_value"))
    matched = cand_lines.join(orig_lines, ["original_path", "line_no"], "left")
    checked = matched.groupBy("file_path", "original_path", "lines").agg(
        F.count_if(F.col("value").eqNullSafe(F.col("original_value"))).alias("equal_lines"))
    return checked.where(F.col("equal_lines") == F.col("lines")) \
                  .select("file_path", "original_path", "lines")


def replayed_batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed_files(log_lines(spark, tables_dir))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines without the replayed files."""
    lines = log_lines(spark, tables_dir)
    return lines.join(replayed_files(lines).select("file_path"), "file_path", "left_anti")


def write_deduplicated_log(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the log without replayed files to ``out_dir`` and returns the replays found."""
    lines = log_lines(spark, tables_dir)
    replays = replayed_files(lines)
    lines.join(replays.select("file_path"), "file_path", "left_anti") \
         .write.mode("overwrite").parquet(out_dir)
    return replays


def _with_event_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_id", decision_event_id(
        F.col("district"), F.col("neighborhood"), F.col("type"), F.col("window_start")))


_CURRENT_COLUMNS = ["event_id", *DECISION_COLUMNS, "file_modified", "file_path", "line_no"]


def current_rows(rows: DataFrame) -> DataFrame:
    """One row per event id: latest file, then most reports, path, line number.

    A single ``max_by`` aggregate, combined map-side, so a hot event id costs
    no more than any other.
    """
    rank = F.struct("file_modified", (F.col("new_count") + F.col("end_count")).alias("total"),
                    "file_path", "line_no")
    best = F.max_by(F.struct(*_CURRENT_COLUMNS[1:]), rank).alias("best")
    return rows.groupBy("event_id").agg(best).select(
        "event_id", *[F.col("best")[c].alias(c) for c in _CURRENT_COLUMNS[1:]])


def decision_log_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current decision per event id over all runs and files."""
    rows = _with_event_id(decision_csv_read(spark, tables_dir))
    return current_rows(rows).drop("file_path", "line_no")


def upsert_current(spark: SparkSession, log_rows: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Merges parsed log rows into the current table kept under ``table_dir``.

    The table is a series of snapshots ``v=<n>``: the merge reads snapshot
    ``version - 1`` (when ``version`` > 0), keeps the winning row per event id
    over old and new rows, writes snapshot ``version`` and returns it.
    """
    candidates = _with_event_id(log_rows).select(*_CURRENT_COLUMNS)
    if version > 0:
        candidates = candidates.unionByName(
            spark.read.parquet(f"{table_dir}/v={version - 1}").select(*_CURRENT_COLUMNS))
    current_rows(candidates).write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    return spark.read.parquet(f"{table_dir}/v={version}")


def _next_version(spark: SparkSession, table_dir: str) -> int:
    """One more than the latest snapshot that was written to its end, or 0."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(table_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(hadoop.Path(f"{table_dir}/v=*/_SUCCESS")) or []
    return 1 + max((int(s.getPath().getParent().getName()[2:]) for s in done), default=-1)


def decision_log_current_table(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Merges every stored log row into the current table, which may hold earlier rows, and returns it."""
    table = upsert_current(spark, decision_csv_read(spark, tables_dir), table_dir, _next_version(spark, table_dir))
    return table.drop("file_path", "line_no")


def decision_log_payloads(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """API bodies of every current decision, for redelivery."""
    return payloads_of(decision_log_current(spark, tables_dir), city)


def decision_log_reason_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and cell: logged rows, first and last reason, reason changes."""
    rows = parse_decision_lines(deduplicated_lines(spark, tables_dir))
    keys = ["run", *CELL_KEYS]
    order = Window.partitionBy(*keys).orderBy("file_modified", "file_path", "line_no")
    changed = ~F.col("decision_reason").eqNullSafe(F.lag("decision_reason", 1).over(order))
    flagged = rows.withColumn("_changed", F.when(F.row_number().over(order) > 1, changed).otherwise(False))
    pos = F.struct("file_modified", "file_path", "line_no")
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("decision_reason", pos).alias("first_reason"),
        F.max_by("decision_reason", pos).alias("last_reason"),
        F.count_if("_changed").alias("changes"),
        F.max(F.col("new_count") + F.col("end_count")).alias("max_total"))
