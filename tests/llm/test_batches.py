from civicpulse.llm.batches import BATCH_TEXTS, bound_text_batches

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_only_larger_and_unlimited_batches_are_lowered(spark):
    before = spark.conf.get(SETTING)
    try:
        for given, expected in ((10_000, BATCH_TEXTS), (0, BATCH_TEXTS), (-1, BATCH_TEXTS), (50, 50)):
            spark.conf.set(SETTING, given)
            bound_text_batches(spark)
            assert int(spark.conf.get(SETTING)) == expected
    finally:
        spark.conf.set(SETTING, before)
