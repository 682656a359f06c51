"""Stream replay trace: live Structured Streaming, catch-up mode and batch replay agree."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from civicpulse.plans.stream_log import decision_update_log, stream_late_data, stream_watermark
from civicpulse.sinks.change_feed import ChangeFeed
from civicpulse.streaming.catchup import read_catchup_output, read_progress, start_catchup_stream
from civicpulse.streaming.decision_stream import (
    read_batch_rows, read_decision_output, start_decision_stream,
)
from civicpulse.streaming.registry_stream import IncidentRegistry, current_registry, start_registry_stream
from civicpulse.streaming.sources import ReportSource
from tests.records import UTC, frame, record, report, write_batches, write_tables_dir

DAY = dt.datetime(2024, 1, 1, tzinfo=UTC)
BASE = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)


def at(hh, mm):
    return (DAY + dt.timedelta(hours=hh, minutes=mm)).strftime("%Y-%m-%dT%H:%M:%SZ")


# Batch inputs: (key, kind, event time); key G has no event time.
TRACE = [
    [("A", "new", at(10, 1)), ("B", "end", at(10, 2))],
    [("A", "new", at(10, 3)), ("B", "new", at(10, 4))],
    [("A", "end", at(10, 5)), ("C", "new", at(10, 24))],
    [("D", "new", at(10, 0))],
    [("C", "new", at(10, 26))],
    [("E", "new", at(10, 6))],
    [("F", "new", at(10, 7)), ("G", "new", None)],
]
EXPECTED = {
    (0, "A", 1, 0, "unattended"), (0, "B", 0, 1, "resolved_only"), (1, "A", 2, 0, "consensus_new"),
    (2, "C", 1, 0, "unattended"), (3, "D", 1, 0, "unattended"), (4, "C", 2, 0, "consensus_new"),
    (5, "E", 1, 0, "unattended"),
}


def _batches():
    out, offset = [], 0
    for b, items in enumerate(TRACE):
        rows = []
        for key, kind, when in items:
            rows.append(record(report(kind=kind, district=key, at=when, report_id=f"{key}{offset}"),
                               BASE + dt.timedelta(seconds=30 * b + 1), offset))
            offset += 1
        out.append(rows)
    return out


def _summary(df):
    return {(r["batch_id"], r["district"], r["new_count"], r["end_count"], r["decision_reason"])
            for r in df.collect()}


def test_batch_replay_trace(spark, workdir):
    tables = write_tables_dir(f"{workdir}/t", [r for b in _batches() for r in b])
    assert _summary(decision_update_log(spark, tables)) == EXPECTED
    late = stream_late_data(spark, tables).collect()
    assert [(r["batch_id"], r["report_id"][0]) for r in late] == [(6, "F")]
    marks = {r["batch_id"]: r["watermark"] for r in stream_watermark(spark, tables).collect()}
    assert marks[0] is None and marks[1] == dt.datetime(2024, 1, 1, 9, 47)
    assert marks[5] == dt.datetime(2024, 1, 1, 10, 11)


def test_live_stream_trace(spark, workdir):
    write_batches(f"{workdir}/in", _batches())
    source = ReportSource(format="parquet", path=f"{workdir}/in", max_per_trigger=1)
    # A made-up endpoint for the test that accepts every post.
    q = start_decision_stream(spark, source, f"{workdir}/out", f"{workdir}/ckpt", f"{workdir}/log",
                              api_url="http://receiver.test/incidents/", trigger={"availableNow": True},
                              transport=lambda url, body, headers, timeout: 201)
    q.awaitTermination()
    assert _summary(read_decision_output(spark, f"{workdir}/out")) == EXPECTED
    deliveries = spark.read.parquet(f"{workdir}/log/deliveries")
    assert deliveries.count() == len(EXPECTED) and deliveries.where("ok").count() == len(EXPECTED)
    counts = {r["batch_id"]: r["rows"] for r in read_batch_rows(spark, f"{workdir}/log").collect()}
    assert counts == {0: 2, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}


def test_catchup_matches_live_log_in_one_physical_batch(spark, workdir):
    write_batches(f"{workdir}/in", _batches())
    source = ReportSource(format="parquet", path=f"{workdir}/in")
    q = start_catchup_stream(spark, source, f"{workdir}/out", f"{workdir}/ckpt", f"{workdir}/log")
    q.awaitTermination()
    assert _summary(read_catchup_output(spark, f"{workdir}/out")) == EXPECTED


def test_catchup_resumes_after_failure_before_commit(spark, workdir):
    batches = _batches()
    os.makedirs(f"{workdir}/in")
    write_batches(f"{workdir}/stage", batches)
    staged = sorted(os.listdir(f"{workdir}/stage"))
    for name in staged[:3]:
        os.link(f"{workdir}/stage/{name}", f"{workdir}/in/{name}")
    source = ReportSource(format="parquet", path=f"{workdir}/in", max_per_trigger=2)
    args = (spark, source, f"{workdir}/out", f"{workdir}/ckpt", f"{workdir}/log")
    start_catchup_stream(*args).awaitTermination()
    for name in staged[3:]:
        os.link(f"{workdir}/stage/{name}", f"{workdir}/in/{name}")

    def crash_once(batch_id, seen=[]):
        if not seen:
            seen.append(batch_id)
            raise RuntimeError("stopped before commit")

    q = start_catchup_stream(*args, after_output=crash_once)
    try:
        q.awaitTermination()
    except Exception:
        pass
    start_catchup_stream(*args).awaitTermination()
    out = read_catchup_output(spark, f"{workdir}/out")
    assert _summary(out) == EXPECTED
    assert out.count() == len(EXPECTED)


def test_catchup_stops_after_any_batch_and_resumes(spark, workdir):
    """Physical batches of three and four 30-second batches, stopped inside both, twice in the second."""
    batches = _batches()
    write_batches(f"{workdir}/in", [sum(batches[:3], []), sum(batches[3:], [])])
    source = ReportSource(format="parquet", path=f"{workdir}/in", max_per_trigger=1)
    args = (spark, source, f"{workdir}/out", f"{workdir}/ckpt", f"{workdir}/log")
    for stop in (0, 2, 3, 5):
        with pytest.raises(StreamingQueryException, match="StoppedAfterBatch"):
            start_catchup_stream(*args, stop_after=stop).awaitTermination()
        assert _summary(read_catchup_output(spark, f"{workdir}/out")) == {e for e in EXPECTED if e[0] <= stop}
    start_catchup_stream(*args).awaitTermination()
    out = read_catchup_output(spark, f"{workdir}/out")
    assert _summary(out) == EXPECTED and out.count() == len(EXPECTED)
    progress = [(r["batch_id"], r["input_rows"], r["decision_rows"], r["max_event_ts"], r["watermark"])
                for r in read_progress(spark, f"{workdir}/log").orderBy("batch_id").collect()]
    day = dt.datetime(2024, 1, 1)
    assert progress == [(0, 6, 4, day + dt.timedelta(hours=10, minutes=24), None),
                        (1, 5, 3, day + dt.timedelta(hours=10, minutes=26), day + dt.timedelta(hours=10, minutes=9))]


def test_registry_stream_matches_batch_registry(spark, workdir):
    rows = [r for b in _batches() for r in b]
    write_batches(f"{workdir}/in", [rows[:3], rows[3:]])
    source = ReportSource(format="parquet", path=f"{workdir}/in", max_per_trigger=1)
    q = start_registry_stream(spark, source, f"{workdir}/out", f"{workdir}/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    got = {(r["district"], r["tracked_id"]) for r in current_registry(spark.read.parquet(f"{workdir}/out")).collect()}
    # A: new, new, end -> closed. B: end (orphan), new -> open by B1.
    assert ("B", "B3") in got and all(k != "A" for k, _ in got)
    assert {k for k, _ in got} == {"B", "C", "D", "E", "F"}
    assert ("C", "C5") in got


def test_registry_goes_on_from_stored_incidents_and_replaces_a_rerun(spark, workdir):
    registry = IncidentRegistry(f"{workdir}/out", f"{workdir}/state")

    def apply(batch_id, *reports):
        registry(frame(spark, [record(report(kind=kind, district=d, at=at(10, minute), report_id=f"{d}{minute}"), BASE)
                               for d, kind, minute in reports]), batch_id)
        rows = spark.read.parquet(f"{workdir}/out/v={batch_id}").collect()
        return {r["district"]: (r["is_open"], r["tracked_id"], r["last_event_ts"].minute) for r in rows}

    assert apply(0, ("A", "new", 5), ("B", "new", 6), ("C", "end", 7)) == {
        "A": (True, "A5", 5), "B": (True, "B6", 6), "C": (False, None, 7)}
    for _ in range(2):  # A's earlier report arrives late, so it joins; B gets a new incident
        assert apply(1, ("A", "new", 1), ("B", "end", 8), ("B", "new", 9)) == {"A": (True, "A5", 1), "B": (True, "B9", 9)}
    assert apply(2, ("A", "end", 3)) == {"A": (False, None, 3)}
    found = current_registry(spark.read.parquet(f"{workdir}/out"))
    assert [(r["district"], r["tracked_id"]) for r in found.collect()] == [("B", "B9")]


def test_kafka_source_options():
    from civicpulse.streaming.sources import reader_options
    opts = reader_options(ReportSource(format="kafka", topic="city.reports", bootstrap_servers="b:9092",
                                       max_per_trigger=5000))
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "city.reports",
                    "startingOffsets": "earliest", "failOnDataLoss": "false",
                    "maxOffsetsPerTrigger": "5000"}
    files = reader_options(ReportSource(format="parquet", path="/x", max_per_trigger=1, path_glob="r.parquet"))
    assert files == {"maxFilesPerTrigger": "1", "pathGlobFilter": "r.parquet"}


def test_catchup_keeps_records_of_intervals_already_covered(spark, workdir):
    """A record whose broker time falls before the last covered interval joins the next batch."""
    batches = _batches()
    late_broker = [record(report(kind="new", district="H", at=at(10, 27), report_id="H0"),
                          BASE + dt.timedelta(seconds=5), 99)]
    write_batches(f"{workdir}/in", [batches[0] + batches[1], batches[2] + late_broker])
    source = ReportSource(format="parquet", path=f"{workdir}/in", max_per_trigger=1)
    start_catchup_stream(spark, source, f"{workdir}/out", f"{workdir}/ckpt", f"{workdir}/log").awaitTermination()
    got = _summary(read_catchup_output(spark, f"{workdir}/out"))
    assert (2, "H", 1, 0, "unattended") in got
    assert {g for g in got if g[1] != "H"} == {e for e in EXPECTED if e[0] <= 2}
    late = spark.read.parquet(f"{workdir}/log/late")
    assert late.count() == 0


def test_change_feed_withdraws_mixed_decisions(spark, workdir):
    """A's decision goes when its end report arrives, B's when a new report follows; stopped and resumed on the way."""
    batches = _batches()
    write_batches(f"{workdir}/in", [sum(batches[:3], []), sum(batches[3:], [])])
    source = ReportSource(format="parquet", path=f"{workdir}/in", max_per_trigger=1)
    args = (spark, source, f"{workdir}/out", f"{workdir}/ckpt", f"{workdir}/log")
    feed = ChangeFeed(spark, f"{workdir}/feed")
    with pytest.raises(StreamingQueryException, match="StoppedAfterBatch"):
        start_catchup_stream(*args, feed=feed, stop_after=1).awaitTermination()
    assert {r["district"] for r in feed.standing().collect()} == {"A"}
    start_catchup_stream(*args, feed=feed).awaitTermination()
    changes = {(r["batch_id"], r["district"], r["op"]) for r in feed.changes().collect()}
    assert changes == {(0, "A", "insert"), (0, "B", "insert"), (1, "A", "update"), (1, "B", "delete"), (2, "A", "delete"),
                       (2, "C", "insert"), (3, "D", "insert"), (4, "C", "update"), (5, "E", "insert")}
    assert {(r["district"], r["new_count"]) for r in feed.standing().collect()} == {("C", 2), ("D", 1), ("E", 1)}
