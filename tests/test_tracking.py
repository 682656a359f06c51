"""Reports linked to incidents as they arrive, against a walk in order of arrival."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civicpulse.streaming.sources import ReportSource
from civicpulse.streaming.tracking import IncidentTracker, read_links, start_tracking_stream
from tests.records import UTC, record, report, table, write_batches

START = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)


def _batches(seed=1, batches=5):
    """Made-up reports, some minutes late, some unreadable, and whether each one forces a new incident."""
    rnd = random.Random(seed)
    out = []
    for b in range(batches):
        rows = []
        for i in range(60):
            arrived = START + dt.timedelta(seconds=b * 120 + rnd.randrange(100))
            at = arrived - dt.timedelta(seconds=rnd.choice([0, 1, 5, 600]))
            body = report(kind=rnd.choice(["new", "new", "end", "New"]), neighborhood=rnd.choice(["N", None]),
                          report_id=rnd.choice([None, f"r{b}-{i}"]), at=at.isoformat().replace("+00:00", "Z"))
            rows.append((record(body if rnd.random() < 0.9 else "{", arrived, b * 60 + i), rnd.choice([True, False, False, None])))
        out.append(rows)
    return out


def _walk(batches, forced):
    import json
    rows = []
    for raw, force in (r for b in batches for r in b):
        body = json.loads(raw["value"]) if raw["value"] != b"{" else {}
        rows.append((int(raw["timestamp"].timestamp()) // 30, body, force and forced))
    numbers = {n: i for i, n in enumerate(sorted({r[0] for r in rows}))}
    usable = [(n, b["reported_at"], b["report_id"], b["report_kind"], b["neighborhood"], f) for n, b, f in rows
              if b.get("report_kind") in ("new", "end")]
    state, out = {}, []
    for n, at, rid, kind, zone, force in sorted(usable, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or "", r[3])):
        linked = None
        if kind == "new":
            if force or zone not in state:
                state[zone] = rid
            linked = state[zone]
        orphan = kind == "end" and zone not in state
        if kind == "end" and not orphan:
            linked = state.pop(zone)
        out.append((numbers[n], rid, at, zone, kind, linked, orphan))
    return sorted(out, key=repr)


def _links(spark, folder):
    return sorted(((r["batch_id"], r["report_id"], r["event_ts"].isoformat() + "Z", r["neighborhood"], r["report_kind"], r["tracked_id"],
                    r["is_orphan"]) for r in read_links(spark, folder).collect()), key=repr)


def _run(spark, base, per_trigger):
    source = ReportSource(format="parquet", path=f"{base}/in", max_per_trigger=per_trigger)
    start_tracking_stream(spark, source, f"{base}/out", f"{base}/ckpt").awaitTermination()


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_links_match_a_walk_in_order_of_arrival(spark, workdir, per_trigger):
    batches = _batches()
    write_batches(f"{workdir}/in", [[r for r, _ in b] for b in batches])
    _run(spark, workdir, per_trigger)
    assert _links(spark, f"{workdir}/out") == _walk(batches, forced=False)


def test_forced_reports_open_incidents_and_links_survive_a_restart(spark, workdir, monkeypatch):
    batches = [[(r, f) for r, f in b if r["value"] == b"{" or b'"report_id": null' not in r["value"]] for b in _batches(2)]
    write_batches(f"{workdir}/in", [[r for r, _ in b] for b in batches])
    for i, rows in enumerate(batches):
        path = f"{workdir}/in/part-{i:05d}.parquet"
        pq.write_table(table([r for r, _ in rows]).append_column("force_new", pa.array([f for _, f in rows], pa.bool_())), path)
        import os
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    save = IncidentTracker._save

    def fail(self, spark, version, *state):
        if version == 2:
            raise RuntimeError("stopped before the state of a micro-batch was written")
        save(self, spark, version, *state)

    monkeypatch.setattr(IncidentTracker, "_save", fail)
    with pytest.raises(Exception):
        _run(spark, workdir, 1)
    monkeypatch.setattr(IncidentTracker, "_save", save)
    _run(spark, workdir, 1)
    assert _links(spark, f"{workdir}/out") == _walk(batches, forced=True)
