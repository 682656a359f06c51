"""Builders for small broker-record inputs used by the tests."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
    ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def report(kind="new", district="D", neighborhood="N", type_="T", at=None, report_id=None,
           lat=40.0, lon=-3.0, reporter="cit-0001", **extra):
    body = {"report_id": report_id, "report_kind": kind, "incident_id": extra.pop("incident_id", None),
            "type": type_, "district": district, "neighborhood": neighborhood,
            "incident_lat": lat, "incident_lon": lon, "reported_at": at,
            "reporter": {"id": reporter} if reporter is not None else None}
    body.update(extra)
    return json.dumps(body)


def record(value, broker_time: dt.datetime, offset=0, partition=0, key=None):
    raw = value.encode("utf-8") if isinstance(value, str) else value
    return {"key": key.encode() if isinstance(key, str) else key, "value": raw, "topic": "reports",
            "partition": partition, "offset": offset, "timestamp": broker_time, "timestampType": 1}


def table(rows):
    return pa.Table.from_pylist(rows, schema=ARROW_SCHEMA)


def write_tables_dir(folder, rows):
    """A tables folder holding only ``report_messages``."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table(rows), os.path.join(folder, "report_messages.parquet"))
    return folder


def write_batches(folder, batches):
    """One Parquet file per batch, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table(rows), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


def frame(spark, rows):
    """The rows as a broker-record DataFrame (written once to a scratch folder)."""
    return spark.read.parquet(write_tables_dir(_tmp(), rows) + "/report_messages.parquet")


def _tmp():
    import tempfile
    return tempfile.mkdtemp(prefix="civicpulse-records-")
