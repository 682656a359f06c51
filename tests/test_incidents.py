"""The chunked registry scan against a direct sequential walk of each key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from civicpulse.operators import incidents as I

KEYS = [("D1", "N1", "T1"), ("D1", None, "T1"), (None, None, None), ("D2", "N2", "T2")]


def _rows(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = rnd.choice(KEYS)
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        rid = None if rnd.random() < 0.05 else f"r{rnd.randrange(0, 300):03d}"
        kind = rnd.choice(["new", "new", "end"])
        rows.append((*key, rid, kind, ts, f"inc{i}"))
        if rnd.random() < 0.1:  # an exact repeat of the record
            rows.append((*key, rid, kind, ts, f"inc{i}"))
    return rows


def _walk(rows):
    """Registry rules applied one report at a time, per key."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[:3], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[5], r[3] is not None, r[3] or "", r[4]))
        open_id, open_ts = None, None
        for r in items:
            d, n, t, rid, kind, ts, _ = r
            if kind == "new":
                if open_ts is None:
                    open_id, open_ts = rid, ts
                out.append((d, n, t, rid, kind, ts, open_id, open_ts, False))
            elif open_ts is not None:
                out.append((d, n, t, rid, kind, ts, open_id, open_ts, False))
                open_id, open_ts = None, None
            else:
                out.append((d, n, t, rid, kind, ts, None, None, True))
    return sorted(out, key=repr)


SCHEMA = "district string, neighborhood string, type string, report_id string, report_kind string, event_ts timestamp, incident_id string"


def test_track_matches_sequential_walk_across_chunks(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    for chunk, per_chunk in ((60, None), (3600, None), (86400, None), (None, 5), (None, 10**6)):
        got = I.track(df, chunk_seconds=chunk, rows_per_chunk=per_chunk).select(
            "district", "neighborhood", "type", "report_id", "report_kind", "event_ts",
            "tracked_id", "opened_at", "is_orphan").collect()
        assert sorted((tuple(r) for r in got), key=repr) == _walk(rows), chunk


def test_open_registry_matches_walk(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    walked = _walk(rows)
    last = {}
    for r in sorted(walked, key=lambda r: (r[5], r[3] is not None, r[3] or "", r[4])):
        last[r[:3]] = r
    expected = sorted(((*k, r[6], r[5]) for k, r in last.items() if r[4] == "new"), key=repr)
    got = I.open_registry(df).select("district", "neighborhood", "type", "tracked_id", "last_event_ts").collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected
    lk = I.last_known_report(df).where(F.col("report_kind") == "new").count()
    assert lk == len(expected)


def _replacing_walk(rows):
    """Replaced incidents, one report at a time: an unknown incident id always opens one."""
    out, state, known = [], {}, set()
    for *key, rid, kind, ts, incident in sorted(rows, key=lambda r: (r[5], r[3] is not None, r[3] or "", r[4], r[6] is not None, r[6] or "")):
        key = tuple(key)
        unknown = incident is not None and (key, incident) not in known
        known.add((key, incident))
        if kind == "end":
            state.pop(key, None)
        elif key in state and not unknown:
            state[key][2] += 1
        else:
            if key in state:
                out.append((*key, *state[key], rid, ts))
            state[key] = [rid, ts, 1]
    return sorted(out, key=repr)


def test_replaced_incidents_match_a_sequential_walk(spark):
    rnd = random.Random(3)
    rows = [(*r[:6], None if rnd.random() < 0.2 else f"inc{rnd.randrange(60)}") for r in _rows(5, 600)]
    rows += rnd.choices(rows, k=80)  # repeated records
    expected = _replacing_walk(rows)
    assert len(expected) > 20
    df = spark.createDataFrame(rows, SCHEMA)
    for chunk in (60, 3600, 10**6):
        got = I.replaced_incidents(df, chunk_seconds=chunk).select(
            "district", "neighborhood", "type", "tracked_id", "opened_at", "new_reports", "replaced_by", "replaced_at")
        assert sorted(map(tuple, got.collect()), key=repr) == expected, chunk
