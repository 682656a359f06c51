"""A clean table of reports, one folder per UTC day, that repeated loads can only complete.

Each report is kept once: of the records that carry its id, the one that reached the broker
first. District, neighborhood and type are written in their commonest spelling among the kept
reports, so case, white space and Unicode form no longer split a name; the ``sent_`` columns
keep what was sent. Records without an event time go to a quarantine table, with the reason.

A load compares the new reports' ids with the table's, then rewrites only the days that gain
or lose a report or whose names have a new commonest spelling. Loading records again changes
nothing, so a load that was interrupted is simply repeated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.reports import lost_reason
from civicpulse.functions.time import utc_day
from civicpulse.operators.names import normal_form
from civicpulse.plans.scratch import checkpointed
from civicpulse.schemas import MESSAGE_SCHEMA, REPORT_FIELD_NAMES, REPORT_SCHEMA, ZONE_KEYS
from civicpulse.sources.reports import parse_messages
from civicpulse.sources.tables import path_exists

POSITION = ["topic", "partition", "offset"]
TABLE_COLUMNS = [*POSITION, "event_ts", "day", *REPORT_FIELD_NAMES, "kafka_ts"]
SENT = [f"sent_{k}" for k in ZONE_KEYS]
_PLACE = [f for f in MESSAGE_SCHEMA.fields if f.name in POSITION]
_STORED = T.StructType([
    *_PLACE, T.StructField("event_ts", T.TimestampType()), *REPORT_SCHEMA.fields, T.StructField("kafka_ts", T.TimestampType()),
    *(T.StructField(c, T.StringType()) for c in SENT), T.StructField("day", T.DateType())])
_QUARANTINE = T.StructType([
    *_PLACE, T.StructField("kafka_ts", T.TimestampType()), T.StructField("reason", T.StringType()), T.StructField("value", T.BinaryType())])
# Respelled names up to which they are broadcast.
BROADCAST_NAMES = 100_000


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """A stored table, without rows if nothing has been written to it yet."""
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def read_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read(spark, f"{table_dir}/reports", _STORED).select(*TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that are not in the table: their position, broker time, reason and value."""
    return _read(spark, f"{table_dir}/quarantine", _QUARANTINE)


def _identity() -> Column:
    """What makes a report one: its id, or without one its position."""
    own = F.struct(*POSITION)
    return F.struct("report_id", F.when(F.col("report_id").isNull(), own).alias("place"))


def _arrival() -> Column:
    return F.struct("kafka_ts", *POSITION)


def load_reports(records: DataFrame, table_dir: str) -> None:
    """Merges broker records into the table in ``table_dir``."""
    spark = records.sparkSession
    parsed = checkpointed(parse_messages(records, keep=[*POSITION, "value"]))
    _quarantine(parsed.where("event_ts is null"), table_dir)

    fresh = parsed.where("event_ts is not null").select(
        *POSITION, "event_ts", *REPORT_FIELD_NAMES, "kafka_ts", *[F.col(k).alias(s) for k, s in zip(ZONE_KEYS, SENT)],
        utc_day(F.col("event_ts")).alias("day"), _identity().alias("identity"), _arrival().alias("arrival"))
    # Only the first of each id leaves a task, so many copies of one report don't meet in one.
    first = Window.partitionBy("identity").orderBy("arrival")
    fresh = fresh.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")

    stored = _read(spark, f"{table_dir}/reports", _STORED)
    known = stored.select(_identity().alias("identity"), _arrival().alias("known_arrival"), F.col("day").alias("known_day"))
    better = checkpointed(fresh.join(known, "identity", "left").where("known_arrival is null or arrival < known_arrival"))
    replaced = better.where("known_arrival is not null").select(F.col("known_arrival").alias("arrival"), "known_day")
    kept = (stored.withColumn("arrival", _arrival()).join(replaced.select("arrival"), "arrival", "left_anti")
            .unionByName(better.drop("identity", "known_arrival", "known_day")).drop("arrival"))

    respelled = checkpointed(_respelled(kept))
    small = respelled.count() <= BROADCAST_NAMES
    for name, sent in zip(ZONE_KEYS, SENT):
        names = respelled.where(F.col("field") == name).select(F.col("raw").alias(sent), "spelling")
        kept = (kept.join(F.broadcast(names) if small else names, sent, "left")
                .withColumn(f"new_{name}", F.coalesce("spelling", sent)).drop("spelling"))
    stale = kept.where(" or ".join(f"not {k} <=> new_{k}" for k in ZONE_KEYS)).select("day")
    days = [r["day"] for r in stale.union(better.select("day")).union(replaced.select("known_day")).distinct().collect()]
    if not days:
        return
    # Checkpointed, because the write replaces the folders that it would read.
    rows = checkpointed(kept.where(F.col("day").isin(days)).withColumns({k: F.col(f"new_{k}") for k in ZONE_KEYS})
                        .select(*_STORED.fieldNames()))
    emptied = set(days) - {r["day"] for r in rows.select("day").distinct().collect()}
    rows = rows.repartition("day", F.pmod(F.xxhash64(*POSITION), F.lit(_files_a_day(rows, len(days)))))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table_dir}/reports"))
    for day in emptied:
        rows.limit(0).drop("day").write.mode("overwrite").parquet(f"{table_dir}/reports/day={day}")


def _files_a_day(rows: DataFrame, days: int, most: int = 2_000_000) -> int:
    return max(1, -(-rows.count() // (days * most)))


def _respelled(reports: DataFrame) -> DataFrame:
    """``field, raw, spelling`` of the names whose commonest spelling is another one; ties go to the smallest."""
    names = F.explode(F.array(*(F.struct(F.lit(k).alias("field"), F.col(s).alias("raw")) for k, s in zip(ZONE_KEYS, SENT))))
    counts = reports.select(names.alias("name")).select("name.*").where("raw is not null").groupBy("field", "raw").count()
    counts = checkpointed(counts.withColumn("form", normal_form("raw")))
    best = counts.groupBy("field", "form").agg(F.min_by("raw", F.struct(-F.col("count"), F.col("raw"))).alias("spelling"))
    return counts.join(best, ["field", "form"]).where("raw <> spelling").select("field", "raw", "spelling")


def _quarantine(lost: DataFrame, table_dir: str) -> None:
    """Appends lost records that the quarantine doesn't hold yet."""
    held = checkpointed(read_quarantine(lost.sparkSession, table_dir).select(*POSITION))
    found = lost.select(*POSITION, "kafka_ts", lost_reason(F.col("value"), F.col("report"), F.col("event_ts")).alias("reason"), "value")
    found.dropDuplicates(POSITION).join(held, POSITION, "left_anti").write.mode("append").parquet(f"{table_dir}/quarantine")
