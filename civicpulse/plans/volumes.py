"""How many new reports come in per hour: alerts on surges, and a forecast of the week ahead.

Both jobs count distinct report ids, so producer retries and repeated records change nothing.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.time import utc_day, utc_hour
from civicpulse.plans.inputs import reports
from civicpulse.plans.scratch import checkpointed
from civicpulse.settings import HOUR_MICROS

USUAL_DAYS = 7
SURGE_SCORE = 3.0

FORECAST_HOURS = 168
FORECAST_START = datetime.datetime(2025, 10, 27, tzinfo=datetime.timezone.utc)


def hourly_new_reports(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """``hour, <names>, reports``: distinct new reports per UTC hour and ``names``."""
    new = reports(spark, tables_dir, fields=["report_id", "report_kind", *names, "reported_at"], keep=()).where(
        (F.col("report_kind") == "new") & F.col("event_ts").isNotNull() & F.col("report_id").isNotNull())
    distinct = new.select(utc_hour(F.col("event_ts")).alias("hour"), *names, "report_id").distinct()
    return distinct.groupBy("hour", *names).agg(F.count("*").alias("reports"))


def _hour_number(hour: Column) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_micros(hour) / HOUR_MICROS)


def report_surge_alerts(spark: SparkSession, tables_dir: str, threshold: float = SURGE_SCORE) -> DataFrame:
    """Hours in which a district gets far more new reports of a type than is usual at that time of day.

    Usual is the mean of the same hour over the seven latest days with reports. The score is the
    excess in units of about one standard deviation, which for counts is the root of the mean.
    """
    counts = checkpointed(hourly_new_reports(spark, tables_dir, "district", "type").withColumn("day", utc_day(F.col("hour"))))
    order = Window.orderBy("day")  # one row per day, however many reports
    days = counts.select("day").distinct().withColumn("number", F.row_number().over(order))
    before = (Window.partitionBy("district", "type", F.pmod(_hour_number(F.col("hour")), F.lit(24)))
              .orderBy("number").rangeBetween(-USUAL_DAYS, -1))
    expected = F.coalesce(F.sum("reports").over(before), F.lit(0)) / USUAL_DAYS
    scored = (counts.join(days, "day").withColumn("expected", expected).where(F.col("number") > USUAL_DAYS)
              .withColumn("score", (F.col("reports") - F.col("expected")) / F.sqrt(F.col("expected") + 1)))
    return scored.where(F.col("score") >= threshold).select("hour", "district", "type", "reports", "expected", "score")


def report_volume_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime.datetime = FORECAST_START) -> DataFrame:
    """Expected and actual new reports per district for each of the 168 hours from ``cutoff``, the start of an hour."""
    counts = checkpointed(hourly_new_reports(spark, tables_dir, "district").where("district is not null"))
    return forecast(counts, cutoff)


def forecast(counts: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """``hour, district, predicted, actual`` from hourly counts per district, of which only those before ``cutoff`` teach.

    A district's mean at an hour of the day, over all days with reports, is scaled by how busy
    that day of the week is in the whole city. Both rest on many more reports than the same hour
    of last week, so single bursts hardly move them.
    """
    first = int(cutoff.timestamp()) // 3600
    numbered = counts.withColumn("number", _hour_number(F.col("hour")))
    # 1970-01-01 was a Thursday; any fixed numbering of the days of the week will do.
    times = {"time_of_day": F.pmod("number", F.lit(24)), "weekday": F.pmod(F.floor(F.col("number") / 24), F.lit(7))}
    past = numbered.where(F.col("number") < first).withColumns(times).withColumn("day", F.floor(F.col("number") / 24))

    days = past.select("day").distinct().count()
    weekdays = past.groupBy("weekday").agg((F.sum("reports") / F.countDistinct("day")).alias("mean"), F.sum("reports").alias("total"))
    busy = F.col("mean") * days / F.sum("total").over(Window.partitionBy())  # seven rows
    weekdays = F.broadcast(weekdays.select("weekday", busy.alias("busy")))
    usual = past.groupBy("district", "time_of_day").agg((F.sum("reports") / days).alias("mean"))

    ahead = F.explode(F.sequence(F.lit(first), F.lit(first + FORECAST_HOURS - 1)))
    hours = past.select("district").distinct().withColumn("number", ahead).withColumns(times)
    predicted = F.coalesce("mean", F.lit(0.0)) * F.coalesce("busy", F.lit(1.0))
    return (hours.join(usual, ["district", "time_of_day"], "left").join(weekdays, "weekday", "left")
            .join(numbered.select("district", "number", "reports"), ["district", "number"], "left")
            .select(F.timestamp_micros(F.col("number") * HOUR_MICROS).alias("hour"), "district", predicted.alias("predicted"),
                    F.coalesce("reports", F.lit(0)).cast("long").alias("actual")))
