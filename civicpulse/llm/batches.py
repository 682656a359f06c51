"""Bounded Arrow batches for operators that hand whole texts to Python."""

from pyspark.sql import SparkSession

# Texts of a batch. Spark's own default of 10,000 holds tens of megabytes of ordinary documents
# several times over, in the executor's memory and in the Python worker's.
BATCH_TEXTS = 1_000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_text_batches(spark: SparkSession, most: int = BATCH_TEXTS) -> None:
    """From now on the session sends at most ``most`` rows to Python at once; a smaller setting stays."""
    if not 0 < int(spark.conf.get(_SETTING)) <= most:
        spark.conf.set(_SETTING, most)
