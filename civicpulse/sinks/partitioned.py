"""Decision tables split into one folder per UTC day of the window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicpulse.schemas import DECISION_SCHEMA


def replace_days(decisions_with_day: DataFrame, out_dir: str) -> None:
    """Writes rows under ``day=...`` folders, replacing only the days present.

    Dynamic partition overwrite leaves every other day's folder untouched.
    """
    (decisions_with_day.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(out_dir))


def read_days(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(list(DECISION_SCHEMA.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(out_dir)
