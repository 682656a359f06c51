"""The streaming jobs over the stored topic against their batch counterparts."""

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.operators import incidents as I
from civicpulse.operators.replay import trigger_interval
from civicpulse.plans import replays
from civicpulse.plans.incidents import trackable_reports
from civicpulse.plans.scratch import scratch_dir
from civicpulse.plans.stream_log import decision_update_log
from civicpulse.plans.stream_log import stream_late_data
from civicpulse.plans.stream_log_sql import DECISION_CHANGE_FEED_SQL
from civicpulse.sources.replay_folder import write_replay_folder
from civicpulse.streaming.catchup import start_catchup_stream
from civicpulse.streaming.sources import ReportSource
from tests.compare import assert_same
from tests.conftest import tables
from tests.records import UTC, record, report, write_tables_dir


def test_streamed_registry_equals_arrival_ordered_registry(spark):
    folder = tables("sf0.001")
    streamed = replays.open_incidents_stream(spark, folder)
    r = trackable_reports(spark, folder).withColumn("interval", trigger_interval(F.col("kafka_ts")))
    batch = I.open_registry(r, order_cols=("interval", "event_ts", "report_id", "report_kind")) \
        .select("district", "neighborhood", "type", "tracked_id", "last_event_ts")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_job_equals_update_log(spark):
    folder = tables("sf0.001")
    got = replays.incident_stream_job(spark, folder)
    want = decision_update_log(spark, folder)

    def rounded(df):
        return df.select(*[F.round(c, 9).alias(c) if c.endswith("_avg") else F.col(c) for c in want.columns])
    assert rounded(got).exceptAll(rounded(want)).count() == 0 and rounded(want).exceptAll(rounded(got)).count() == 0


def test_catchup_late_side_table_equals_batch_late_records(spark):
    folder = tables("sf0.01")
    base = scratch_dir(spark, "late-check")
    write_replay_folder(spark, folder, f"{base}/in", 28)
    source = ReportSource(format="parquet", path=f"{base}/in", max_per_trigger=7)
    start_catchup_stream(spark, source, f"{base}/out", f"{base}/ckpt", f"{base}/log").awaitTermination()
    cols = ["batch_id", "topic", "partition", "offset", "event_ts", "window_end", "threshold"]
    side = spark.read.parquet(f"{base}/log/late").select(*cols)
    batch = stream_late_data(spark, folder).select(*cols)
    assert side.count() > 0
    assert side.exceptAll(batch).count() == 0 and batch.exceptAll(side).count() == 0


def test_change_feed_matches_reference_sql(spark):
    folder = tables("sf0.001")
    assert_same(replays.decision_change_feed(spark, folder), DECISION_CHANGE_FEED_SQL, folder)


def test_many_replay_files_run_in_few_batches(spark, workdir, monkeypatch):
    monkeypatch.setattr(replays, "replay_files", lambda *_: 40)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [record(report(at="2024-01-01T00:00:00Z", report_id=str(i)), start + dt.timedelta(minutes=i), i) for i in range(80)]
    _, source = replays._replay(spark, write_tables_dir(f"{workdir}/tables", rows), "few-batches")
    assert spark.read.parquet(source.path).count() == 80
    assert 10 <= source.max_per_trigger < 40
