"""Report-level jobs: parsing stages, labels, encodings and data-quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import schemas
from civicpulse.functions.reports import (
    citizen_number, decode_utf8, encode_report, is_kind, lost_reason, padded_reporter_id, report_labels,
)
from civicpulse.functions.time import seconds_between, utc_day, utc_hour
from civicpulse.operators.names import normal_form
from civicpulse.plans.inputs import report_records, reports
from civicpulse.sources import reports as report_source

ALL_FIELDS = schemas.REPORT_FIELD_NAMES


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text beside its broker time."""
    return report_source.decode_envelope(report_records(spark, tables_dir))


def parse_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's position and its report parsed against the fixed schema."""
    parsed = reports(spark, tables_dir, fields=ALL_FIELDS, keep=("topic", "partition", "offset"),
                     with_event_time=False)
    return parsed.select("topic", "partition", "offset", "report")


def flatten_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 report fields as columns, then the broker time."""
    parsed = reports(spark, tables_dir, fields=ALL_FIELDS, keep=())
    return parsed.select(*ALL_FIELDS, "kafka_ts")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports(spark, tables_dir, fields=["report_id", "reported_at"], keep=()) \
        .select("report_id", "reported_at", "event_ts")


def flag_report_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reports(spark, tables_dir, fields=["report_id", "report_kind"], keep=())
    return r.select("report_id", "report_kind",
                    is_kind(F.col("report_kind"), "new").alias("is_new"),
                    is_kind(F.col("report_kind"), "end").alias("is_end"))


def unparseable_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the decision jobs lose, with the first reason that applies."""
    r = reports(spark, tables_dir, fields=ALL_FIELDS, keep=("topic", "partition", "offset", "value"))
    reason = lost_reason(F.col("value"), F.col("report"), F.col("event_ts"))
    return r.select("topic", "partition", "offset", "kafka_ts", reason.alias("reason")) \
            .where(F.col("reason").isNotNull())


def quarantine_unparseable(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the lost records with their reason to ``out_dir`` (Parquet) and
    returns what was written."""
    lost = unparseable_reports(spark, tables_dir)
    lost.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def derive_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, description, status and padded reporter id of new and end reports."""
    r = reports(spark, tables_dir, fields=["report_id", "report_kind", "type", "reporter"],
                keep=(), with_event_time=False)
    n = citizen_number(F.col("reporter.id"))
    eligible = r.where(F.col("report_kind").isin("new", "end") & F.col("type").isNotNull()) \
                .withColumn("n", n).where(F.col("n").isNotNull())
    title, description, status = report_labels(F.col("report_kind"), F.col("type"), F.col("n"))
    return eligible.select("report_id", title.alias("title"), description.alias("description"),
                           status.alias("status"), padded_reporter_id(F.col("n")).alias("reporter_id"))


def encode_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed report written back as wire JSON with all 17 keys."""
    r = reports(spark, tables_dir, fields=ALL_FIELDS, keep=(), with_event_time=False) \
        .where(F.col("report").isNotNull())
    return r.select("report_id", encode_report({f: F.col(f) for f in ALL_FIELDS}).alias("json"))


def report_publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records for republishing: key the incident id, value the wire JSON."""
    r = reports(spark, tables_dir, fields=ALL_FIELDS, keep=(), with_event_time=False) \
        .where(F.col("report_id").isNotNull())
    return r.select(F.col("incident_id").cast("binary").alias("key"),
                    encode_report({f: F.col(f) for f in ALL_FIELDS}).cast("binary").alias("value"))


def duplicate_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ids delivered in more than one record."""
    r = reports(spark, tables_dir, fields=["report_id"], keep=("value",), with_event_time=False) \
        .where(F.col("report_id").isNotNull())
    # Distinct values are counted on a SHA-256 digest: the shuffle carries 32
    # bytes per record instead of report texts that can run to many kilobytes.
    g = r.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.sha2(F.col("value"), 256)).alias("distinct_values"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"))
    return g.where(F.col("copies") > 1)


def unknown_report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON keys outside the report schema, with how often they occur."""
    records = report_records(spark, tables_dir).select(
        F.col("timestamp").alias("kafka_ts"),
        F.json_object_keys(decode_utf8(F.col("value"))).alias("keys"))
    known = F.array(*[F.lit(f) for f in ALL_FIELDS])
    unknown = records.where(F.col("keys").isNotNull()) \
        .select("kafka_ts", F.explode(F.array_distinct(F.array_except("keys", known))).alias("key_name"))
    return unknown.groupBy("key_name").agg(F.count(F.lit(1)).alias("records"),
                                           F.min("kafka_ts").alias("first_kafka_ts"))


def name_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms of zone and type names that occur with several spellings.

    Counts per raw spelling are aggregated first, so the normalization UDF
    sees only distinct names.
    """
    r = reports(spark, tables_dir, fields=["district", "neighborhood", "type"], keep=(),
                with_event_time=False).where(F.col("report").isNotNull())
    stacked = r.select(F.explode(F.array(
        F.struct(F.lit("district").alias("field"), F.col("district").alias("raw")),
        F.struct(F.lit("neighborhood").alias("field"), F.col("neighborhood").alias("raw")),
        F.struct(F.lit("type").alias("field"), F.col("type").alias("raw")),
    )).alias("s")).select("s.field", "s.raw").where(F.col("raw").isNotNull())
    spellings = stacked.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("n"))
    normed = spellings.withColumn("normal_form", normal_form(F.col("raw")))
    g = normed.groupBy("field", "normal_form").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("reports"))
    return g.where(F.col("spellings") >= 2)


def incident_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident ids whose reports disagree on zone or type."""
    r = reports(spark, tables_dir, fields=["incident_id", "district", "neighborhood", "type"],
                keep=("key",), with_event_time=False).where(F.col("incident_id").isNotNull())
    key_text = decode_utf8(F.col("key"))
    mismatch = key_text.isNull() | (key_text != F.col("incident_id"))
    g = r.groupBy("incident_id").agg(
        F.countDistinct(F.struct("district", "neighborhood", "type")).alias("triples"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if(mismatch).alias("key_mismatches"))
    return g.where(F.col("triples") > 1)


def reporter_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per citizen: reports by kind, distinct reports, active days, time span."""
    r = reports(spark, tables_dir, fields=["report_id", "report_kind", "reporter", "reported_at"], keep=()) \
        .withColumn("reporter_id", F.col("reporter.id")).where(F.col("reporter_id").isNotNull())
    return r.groupBy("reporter_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(is_kind(F.col("report_kind"), "new")).cast("bigint").alias("new_reports"),
        F.sum(is_kind(F.col("report_kind"), "end")).cast("bigint").alias("end_reports"),
        F.countDistinct("report_id").alias("distinct_reports"),
        F.countDistinct(utc_day(F.col("event_ts"))).alias("active_days"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"))


def approx_distinct_reporters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Reports and approximate distinct citizens per UTC day and district (HyperLogLog++)."""
    r = reports(spark, tables_dir, fields=["district", "reporter", "reported_at"], keep=()) \
        .where(F.col("event_ts").isNotNull() & F.col("reporter.id").isNotNull())
    return r.groupBy(utc_day(F.col("event_ts")).alias("day"), "district").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("reporter.id", rsd).alias("reporters"))


def _lags(spark, tables_dir, fields=("reported_at",)):
    r = reports(spark, tables_dir, fields=list(fields), keep=()).where(F.col("event_ts").isNotNull())
    return r.withColumn("lag_seconds", seconds_between(F.col("kafka_ts"), F.col("event_ts")))


def broker_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of arrival lag per UTC day of event time.

    ``percentile_approx`` keeps a mergeable sketch per day, so the quantiles
    need no sort of a day's lags.
    """
    lags = _lags(spark, tables_dir)
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    g = lags.groupBy(utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), q.alias("q"))
    return g.select("day", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"))


# Arrival-lag buckets: name and exclusive upper bound in seconds, in order.
LAG_BUCKETS = [
    ("ahead", 0.0),
    ("under_10s", 10.0),
    ("under_1m", 60.0),
    ("under_15m", 900.0),
    ("under_1h", 3600.0),
]
LAST_LAG_BUCKET = "over_1h"


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per UTC hour of event time and arrival-lag bucket, with the worst lag."""
    lags = _lags(spark, tables_dir)
    bucket = None
    for name, upper in LAG_BUCKETS:
        cond = F.col("lag_seconds") < F.lit(upper)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit(LAST_LAG_BUCKET))
    return lags.groupBy(utc_hour(F.col("event_ts")).alias("hour"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("reports"), F.max("lag_seconds").alias("max_lag_seconds"))


def type_hourly_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report volume per district and type, split by kind."""
    r = reports(spark, tables_dir, fields=["district", "type", "report_kind", "reported_at"], keep=()) \
        .where(F.col("event_ts").isNotNull())
    new = is_kind(F.col("report_kind"), "new")
    end = is_kind(F.col("report_kind"), "end")
    return r.groupBy(utc_hour(F.col("event_ts")).alias("hour"), "district", "type").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(new).cast("bigint").alias("new_reports"),
        F.sum(end).cast("bigint").alias("end_reports"),
        F.sum(1 - new - end).cast("bigint").alias("other_reports"))


def source_channel_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per UTC broker day and channel, with the timed and usable share."""
    r = reports(spark, tables_dir, fields=["source", "report_kind", "reported_at"], keep=()) \
        .where(F.col("report").isNotNull())
    timed = F.col("event_ts").isNotNull()
    usable = timed & F.col("report_kind").isin("new", "end")
    return r.groupBy(utc_day(F.col("kafka_ts")).alias("day"), "source").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(timed).alias("timed"),
        F.count_if(usable).alias("usable"))
