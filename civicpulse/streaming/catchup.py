"""Catch-up mode of the decision stream: the live log, from backlogs of any size.

The live query (``decision_stream``) emits one update per 30-second trigger,
so its log depends on where micro-batches fall. Draining a backlog (a topic
after an outage, or a stored dump) through it would need one micro-batch per
30 seconds of history. This mode takes physical micro-batches of any size and
splits each into the 30-second batches of broker time the live stream would
have run, emitting exactly the live log: the same batch ids, cumulative cell
values, watermark and late-record drops.

Between physical batches it carries, as Parquet under ``state_dir``:

* ``cells``  cumulative partial aggregates of every cell still open (cells
  whose window ended before the next late threshold are evicted), and
* ``meta``   the next batch id, last interval and the last two running maxima
  of event time, which fix the next watermarks.

Every physical batch ``n`` reads state ``v=n-1``, writes its CSV rows, with the
batch id as first column, into the folder ``v=n`` (a rerun replaces it), writes the records it drops as late to a side table, posts the
payloads, and only then writes state ``v=n`` and a row of progress. A batch
interrupted before Spark commits it is rerun from the same state and records
and replaces its partial output.

The stream can be told to stop after any 30-second batch. Where that lies inside a physical
batch, the part up to there is written and gets a state of its own, ``v=n.0``; Spark reruns
the physical batch on restart, and the sink goes on from that part.
"""

import datetime
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.operators import replay as R
from civicpulse.plans.payloads import payloads_of
from civicpulse.schemas import DECISION_COLUMNS, DECISION_INPUT_FIELDS
from civicpulse.settings import DEFAULT_CITY, WATERMARK_DELAY, WATERMARK_MICROS
from civicpulse.sinks import csv as csv_sink
from civicpulse.sinks import http as http_sink
from civicpulse.sources.reports import parse_messages
from civicpulse.sources.tables import path_exists
from civicpulse.streaming.sources import ReportSource, report_stream

META_SCHEMA = "next_batch_id long, last_interval long, m_last timestamp, m_prev timestamp"


class StoppedAfterBatch(RuntimeError):
    """The stream has reached the 30-second batch after which it was to stop."""


@dataclass
class CatchUpDecisionSink:
    """``foreachBatch`` target replaying 30-second micro-batches inside each batch."""
    output_dir: str
    state_dir: str
    log_dir: str
    api_url: str = None
    city: str = DEFAULT_CITY
    timeout: float = 10.0
    transport: object = None
    after_output: object = None
    stop_after: int = None
    outbox: object = None
    feed: object = None

    def _load(self, spark, version):
        base = f"{self.state_dir}/v={version}"
        meta = spark.read.parquet(f"{base}/meta").withColumns(
            {name: F.unix_micros(name) for name in ("m_last", "m_prev")}).first()
        if meta is None:
            return None, None
        carried = R.Carried(meta["next_batch_id"], meta["last_interval"], _instant(meta["m_last"]), _instant(meta["m_prev"]))
        return carried, spark.read.parquet(f"{base}/cells")

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark, started = records.sparkSession, datetime.datetime.now(datetime.timezone.utc)
        carried, cells = self._load(spark, batch_id - 1) if batch_id else (None, None)
        before = carried
        part = 0
        while path_exists(spark, f"{self.state_dir}/v={batch_id}.{part}/meta/_SUCCESS"):
            part += 1
        parsed = parse_messages(records, DECISION_INPUT_FIELDS, keep=("topic", "partition", "offset"))
        whole = parsed = parsed.persist()
        try:
            if part:  # stopped inside this batch before: its first intervals are done
                done, cells = self._load(spark, f"{batch_id}.{part - 1}")
                parsed, carried = parsed.where(_interval(before) > done.last_interval), done
            if self.stop_after is not None and carried is not None and carried.next_batch_id > self.stop_after:
                raise StoppedAfterBatch(f"stopped after batch {self.stop_after}")
            stats = R.batch_statistics(parsed, carried).persist()
            version = str(batch_id)
            if self.stop_after is not None:
                cut = stats.agg(F.max("batch_id").alias("last"), F.max(
                    F.when(F.col("batch_id") <= self.stop_after, F.col("interval"))).alias("interval")).first()
                if cut["last"] is not None and cut["last"] > self.stop_after:
                    version = f"{batch_id}.{part}"
                    stats = stats.where(F.col("batch_id") <= self.stop_after)
                    parsed = parsed.where(_interval(carried) <= cut["interval"])
            self._emit(spark, version, parsed, stats, carried, cells)
            if version != str(batch_id):
                raise StoppedAfterBatch(f"stopped after batch {self.stop_after}")
            self._save_progress(spark, batch_id, started, whole, before)
        finally:
            whole.unpersist()

    def _emit(self, spark, version: str, parsed: DataFrame, stats: DataFrame, carried, cells) -> None:
        """Writes the log of ``parsed`` and then the state after it."""
        last = stats.agg(F.max_by(F.struct("batch_id", "interval", F.unix_micros("max_event_ts").alias("max_event_ts"),
                                           F.unix_micros("prev_max_event_ts").alias("prev_max_event_ts")),
                                  F.col("interval")).alias("l")).first()["l"]
        if last is None:
            self._save_state(spark, version, carried, cells)
            return
        assigned = R.assign_batches(parsed, stats, carried)
        changes = R.cell_changes(assigned, cells).where(F.col("op").isNotNull()).persist()
        log = changes.where(F.col("decision_reason").isNotNull()).drop("op")
        (log.select("batch_id", *DECISION_COLUMNS).write.mode("overwrite").option("header", True)
            .options(**csv_sink.LOG_CSV_OPTIONS).csv(f"{self.output_dir}/v={version}"))
        log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")) \
           .write.mode("overwrite").parquet(f"{self.log_dir}/batch_rows/v={version}")
        # Records dropped as late go to a side table instead of vanishing.
        assigned.where(F.col("is_late")).select(
            "batch_id", "topic", "partition", "offset", "event_ts", "window_end",
            F.col("late_threshold").alias("threshold"),
        ).write.mode("overwrite").parquet(f"{self.log_dir}/late/v={version}")
        if self.api_url:
            posted = payloads_of(log.select(*DECISION_COLUMNS), self.city)
            http_sink.post_payloads(posted, self.api_url, f"{self.log_dir}/deliveries/v={version}",
                                    timeout=self.timeout, transport=self.transport)
        if self.outbox is not None:
            self.outbox.add(payloads_of(log, self.city, keep=["batch_id"]), version)
            self.outbox.deliver()
        if self.feed is not None:
            self.feed.add(changes, version, last["batch_id"])
        if self.after_output is not None:
            self.after_output(version)
        threshold = None
        if last["prev_max_event_ts"] is not None:
            threshold = _instant(last["prev_max_event_ts"] - WATERMARK_MICROS)
        new_cells = R.cell_state(assigned, cells, evict_before=threshold)
        new_carried = R.Carried(last["batch_id"] + 1, last["interval"], _instant(last["max_event_ts"]),
                                _instant(last["prev_max_event_ts"]))
        self._save_state(spark, version, new_carried, new_cells)
        changes.unpersist()
        stats.unpersist()

    def _save_progress(self, spark, batch_id: int, started: datetime.datetime, records: DataFrame, before) -> None:
        """One row on what the physical batch read and wrote, in all its parts, and how long its last run took."""
        versions = [f"{self.log_dir}/batch_rows/v={v}" for v in (batch_id, f"{batch_id}.*")]
        rows = 0
        for path in versions:
            try:
                rows += spark.read.schema("batch_id long, rows long").parquet(path).agg(F.sum("rows")).first()[0] or 0
            except AnalysisException:  # nothing was emitted
                pass
        read = records.agg(F.count("*").alias("input_rows"), F.date_trunc("millisecond", F.max("event_ts")).alias("max_event_ts"))
        elapsed = datetime.datetime.now(datetime.timezone.utc) - started
        watermark = F.lit(before.m_last if before else None).cast("timestamp") - F.expr(f"INTERVAL {WATERMARK_DELAY}")
        (read.select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(started).alias("started_at"),
                     F.lit(int(elapsed.total_seconds() * 1000)).cast("long").alias("processing_ms"), "input_rows",
                     F.lit(rows).cast("long").alias("decision_rows"), "max_event_ts",
                     F.date_trunc("millisecond", watermark).alias("watermark"))
         .coalesce(1).write.mode("overwrite").parquet(f"{self.log_dir}/progress/v={batch_id}"))

    def _save_state(self, spark, batch_id, carried, cells):
        base = f"{self.state_dir}/v={batch_id}"
        if cells is None:
            cells = spark.createDataFrame([], _CELL_STATE_SCHEMA)
        cells.write.mode("overwrite").parquet(f"{base}/cells")
        rows = [] if carried is None else [(carried.next_batch_id, carried.last_interval,
                                            carried.m_last, carried.m_prev)]
        spark.createDataFrame(rows, META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/meta")


_CELL_STATE_SCHEMA = ("window_start timestamp, district string, neighborhood string, type string, "
                      "batch_id long, window_end timestamp, b_new long, b_end long, "
                      "b_first timestamp, b_last timestamp, b_lat_sum double, b_lat_n long, "
                      "b_lon_sum double, b_lon_n long")


def _interval(carried) -> Column:
    """The interval of a record; those a carried log already covered count as the next one."""
    interval = R.trigger_interval(F.col("kafka_ts"))
    return interval if carried is None else F.greatest(interval, F.lit(carried.last_interval + 1))


def _instant(micros: int | None) -> datetime.datetime | None:
    """An instant that does not depend on the local zone or its clock changes."""
    if micros is None:
        return None
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(microseconds=micros)


def read_catchup_output(spark, output_dir: str) -> DataFrame:
    """All decision rows the catch-up stream wrote, with the ``batch_id`` of the live log."""
    return csv_sink.read_decisions(spark, f"{output_dir}/v=*", csv_sink.LOG_CSV_OPTIONS, before="batch_id bigint, ")


def read_progress(spark, log_dir: str) -> DataFrame:
    """One row per physical micro-batch run so far: rows read and emitted, time taken, watermark."""
    return spark.read.parquet(f"{log_dir}/progress/v=*")


def start_catchup_stream(spark, source: ReportSource, output_dir: str, checkpoint_dir: str,
                         log_dir: str, api_url: str = None, city: str = DEFAULT_CITY,
                         trigger: dict = None, transport=None, after_output=None, stop_after: int = None, outbox=None, feed=None):
    """Starts the catch-up decision stream; returns its ``StreamingQuery``.

    With ``stop_after`` the query fails with ``StoppedAfterBatch`` once that 30-second batch is
    written; started again from the same folders, it goes on with the next. An ``outbox`` gets
    every payload and keeps those that the receiver refuses. A ``feed`` gets every change of a
    decision, withdrawals included.

    Offsets live in ``checkpoint_dir``; cell and watermark state in its
    ``state`` subfolder. ``trigger`` defaults to draining what is available.
    """
    sink = CatchUpDecisionSink(output_dir, f"{checkpoint_dir}/state", log_dir, api_url, city,
                               transport=transport, after_output=after_output, stop_after=stop_after, outbox=outbox,
                               feed=feed)
    writer = (report_stream(spark, source).writeStream
              .option("checkpointLocation", f"{checkpoint_dir}/offsets")
              .foreachBatch(sink)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()

