import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.reports import parse_event_time
from civicpulse.sources.reports import parse_messages
from tests.records import UTC, frame, record, report

T0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T10:00:00.123456789Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    ("2024-01-01T10:00:00.5Z", dt.datetime(2024, 1, 1, 10, 0, 0, 500000)),
    ("2024-01-01T12:00:00+02:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T06:00:00-04:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T06:00:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01 06:00:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T06:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01", dt.datetime(2024, 1, 1, 4, 0)),
    ("1704103200000", None),
    ("x", None),
    ("", None),
    (None, None),
    ("2024-02-30T10:00:00Z", None),
    ("2024-01-01T25:00:00Z", None),
    ("2024-01-01T10:00:00.Z", None),
    (" 2024-01-01T10:00:00Z", None),
])
def test_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("ts")).first()["ts"]
    assert got == expected


def test_event_time_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01T06:00:00",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        micros = df.select(F.unix_micros(parse_event_time(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC).timestamp()) * 1_000_000


def test_permissive_json(spark):
    rows = [
        record(report(report_id="ok", at="2024-01-01T10:00:00Z"), T0, 0),
        record('{"report_id": "broken", ', T0, 1),          # truncated JSON
        record('[{"report_id": "in-array"}]', T0, 2),       # top-level array
        record("", T0, 3),                                  # empty value
        record(None, T0, 4),                                # null value
        record('{"report_id": "typed", "incident_lat": "1.5", "reporter": "cit-1", "Type": "X"}', T0, 5),
        record('{\n  "report_id": "multi",\n  "type": 7\n}', T0, 6),
    ]
    got = {r["offset"]: r for r in parse_messages(frame(spark, rows)).collect()}
    assert got[0]["report_id"] == "ok" and got[0]["event_ts"] == dt.datetime(2024, 1, 1, 10, 0)
    assert got[1]["report"] is not None and got[1]["report_id"] is None
    assert got[2]["report_id"] is None
    assert got[3]["report"] is None and got[4]["report"] is None
    assert got[5]["report_id"] == "typed" and got[5]["incident_lat"] is None
    assert got[5]["reporter"] is None and got[5]["type"] is None
    assert got[6]["report_id"] == "multi" and got[6]["type"] == "7"
