"""Streaming queries over the stored topic, driven through replay folders.

Each function takes ``(spark, tables_dir)``. It cuts the stored dump into a
replay folder of interval-ordered files (see ``replay_input``), runs the
library's streaming job over it to completion, and returns what the job
wrote, read back.
"""

from pyspark.errors import StreamingQueryException

from civicpulse.plans.scratch import scratch_dir
from civicpulse.plans.sinks import DEFAULT_API_URL
from civicpulse.sinks.change_feed import ChangeFeed
from civicpulse.sinks.outbox import ATTEMPT_HEADER, Outbox
from civicpulse.streaming.catchup import StoppedAfterBatch, read_catchup_output, read_progress, start_catchup_stream
from civicpulse.sources.replay_folder import write_replay_folder
from civicpulse.sources.tables import read_table
from civicpulse.streaming.registry_stream import current_registry, start_registry_stream
from civicpulse.streaming.sources import ReportSource
from civicpulse.streaming.tracking import read_links, start_tracking_stream


# A file is read by one task, so a physical micro-batch has enough of them for many tasks.
FILE_RECORDS = 50_000
MOST_BATCH_FILES = 120


def replay_files(spark, tables_dir):
    """Files of about FILE_RECORDS records, and enough of them for several physical batches."""
    return max(8, -(-read_table(spark, tables_dir, "report_messages").count() // FILE_RECORDS))


def batch_files(files):
    """Files in a physical micro-batch: a quarter of them, or MOST_BATCH_FILES if that is less."""
    return min(MOST_BATCH_FILES, -(-files // 4))


def _replay(spark, tables_dir, name):
    """A new working folder, and the stored topic as a source that is replayed from there."""
    base, files = scratch_dir(spark, name), replay_files(spark, tables_dir)
    write_replay_folder(spark, tables_dir, f"{base}/in", files)
    return base, ReportSource(format="parquet", path=f"{base}/in", max_per_trigger=batch_files(files))


def _run_catchup(spark, base, source, **options):
    start_catchup_stream(spark, source, f"{base}/out", f"{base}/ckpt", f"{base}/log", **options).awaitTermination()


def incident_stream_job(spark, tables_dir):
    """The decision stream over the whole topic: CSV rows written, with batch ids."""
    base, source = _replay(spark, tables_dir, "stream-job")
    _run_catchup(spark, base, source, api_url=DEFAULT_API_URL)
    return read_catchup_output(spark, f"{base}/out").select(
        "batch_id", "window_start", "window_end", "district", "neighborhood", "type", "new_count",
        "end_count", "first_event_ts", "last_event_ts", "lat_avg", "lon_avg", "decision_reason")


def stream_checkpoint_resume(spark, tables_dir, stop_after: int = 100):
    """Stops the stream after its 30-second batch ``stop_after`` and resumes it from its checkpoint."""
    base, source = _replay(spark, tables_dir, "stream-resume")
    try:
        _run_catchup(spark, base, source, stop_after=stop_after)
    except StreamingQueryException as stopped:
        if StoppedAfterBatch.__name__ not in str(stopped):
            raise
    _run_catchup(spark, base, source)
    return read_catchup_output(spark, f"{base}/out").select(
        "batch_id", "window_start", "window_end", "district", "neighborhood", "type", "new_count",
        "end_count", "first_event_ts", "last_event_ts", "lat_avg", "lon_avg", "decision_reason")


def sink_batch_fanout(spark, tables_dir):
    """CSV then HTTP per micro-batch; returns the recorded delivery outcomes."""
    base, source = _replay(spark, tables_dir, "fanout")
    _run_catchup(spark, base, source, api_url=DEFAULT_API_URL)
    return spark.read.parquet(f"{base}/log/deliveries")


def open_incidents_stream(spark, tables_dir):
    """The streamed open-incident registry after the whole topic."""
    base, source = _replay(spark, tables_dir, "registry-stream")
    q = start_registry_stream(spark, source, f"{base}/out", f"{base}/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    return current_registry(spark.read.parquet(f"{base}/out"))


def track_incidents_stream(spark, tables_dir):
    """Every new and end report with the incident that it opened, joined or closed on arrival."""
    base, source = _replay(spark, tables_dir, "tracking-stream")
    start_tracking_stream(spark, source, f"{base}/out", f"{base}/ckpt").awaitTermination()
    return read_links(spark, f"{base}/out")


def stream_live_progress(spark, tables_dir):
    """What each physical micro-batch of the decision stream read and emitted, and how long it took."""
    base, source = _replay(spark, tables_dir, "progress")
    _run_catchup(spark, base, source)
    return read_progress(spark, f"{base}/log")


def decision_change_feed(spark, tables_dir):
    """Every insert, update and delete of a decision as the stream takes in the whole topic."""
    base, source = _replay(spark, tables_dir, "change-feed")
    feed = ChangeFeed(spark, f"{base}/feed")
    _run_catchup(spark, base, source, feed=feed)
    return feed.changes()


def busy_receiver(url: str, body: str, headers: dict, timeout: float) -> int:
    """Stands in for an API that is too busy for the first two posts of every payload."""
    return 201 if int(headers[ATTEMPT_HEADER]) > 2 else 503


def decision_redelivery(spark, tables_dir, receiver=busy_receiver, url: str = DEFAULT_API_URL, pause: float = 30.0):
    """Posts every decision update until ``receiver`` accepts it; returns the posts that each one took."""
    base, source = _replay(spark, tables_dir, "redelivery")
    outbox = Outbox(spark, f"{base}/outbox", url, receiver)
    _run_catchup(spark, base, source, outbox=outbox)
    outbox.deliver_all(pause)
    return outbox.delivered()
