import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicpulse.functions import decisions as D
from civicpulse.functions.time import iso_utc_seconds
from civicpulse.schemas import DECISION_COLUMNS, DECISION_SCHEMA
from civicpulse.sinks import csv as csv_sink


@pytest.mark.parametrize("new,end,reason,status", [
    (0, 0, None, None), (1, 0, "unattended", "active"), (2, 0, "consensus_new", "active"),
    (3, 0, "consensus_new", "active"), (0, 1, "resolved_only", "closed"),
    (0, 2, "resolved_only", "closed"), (1, 1, None, None), (2, 1, None, None),
])
def test_rule_table(spark, new, end, reason, status):
    df = spark.createDataFrame([(new, end)], "n long, e long")
    r = df.select(D.decision_reason(F.col("n"), F.col("e")).alias("r")).first()["r"]
    assert r == reason
    if reason:
        s = df.select(D.business_status(F.lit(reason), F.col("n"), F.col("e"))).first()[0]
        assert s == status


def _decision(**kw):
    base = dict(window_start=dt.datetime(2024, 1, 1, 10, 0), window_end=dt.datetime(2024, 1, 1, 10, 10),
                district="D0", neighborhood="N1", type="outage", new_count=2, end_count=0,
                first_event_ts=dt.datetime(2024, 1, 1, 10, 1), last_event_ts=dt.datetime(2024, 1, 1, 10, 2),
                lat_avg=40.25, lon_avg=-3.5, decision_reason="consensus_new")
    base.update(kw)
    return tuple(base[c] for c in DECISION_COLUMNS)


def test_golden_payload(spark):
    df = spark.createDataFrame([_decision()], DECISION_SCHEMA)
    row = {c: F.col(c) for c in DECISION_COLUMNS}
    body = df.select(D.payload_body(row, "Madrid")).first()[0]
    parsed = json.loads(body)
    assert list(parsed) == ["source", "category", "status", "city", "street", "street_number", "lat", "lon",
                            "start_ts_utc", "end_ts_utc", "description", "event_id"]
    assert parsed == {
        "source": "spark", "category": "outage", "status": "active", "city": "Madrid", "street": "N1",
        "street_number": "", "lat": 40.25, "lon": -3.5, "start_ts_utc": "2024-01-01T10:00:00Z",
        "end_ts_utc": "2024-01-01T10:10:00Z",
        "description": "status=active; rule=consensus_new; new=2; end=0; district=D0; neighborhood=N1",
        "event_id": "D0_N1_outage_1704103200000",
    }


def test_payload_defaults_and_escaping(spark):
    df = spark.createDataFrame([_decision(district=None, neighborhood='Callejón "La Piedra"', lat_avg=None)],
                               DECISION_SCHEMA)
    body = json.loads(df.select(D.payload_body({c: F.col(c) for c in DECISION_COLUMNS}, "X")).first()[0])
    assert body["lat"] == 0.0 and body["street"] == 'Callejón "La Piedra"'
    assert body["event_id"] == '_Callejón "La Piedra"_outage_1704103200000'


def test_iso_utc_under_other_zone(spark):
    df = spark.createDataFrame([_decision()], DECISION_SCHEMA)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Santo_Domingo")
        assert df.select(iso_utc_seconds(F.col("window_start"))).first()[0] == "2024-01-01T10:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_csv_line_format(spark):
    df = spark.createDataFrame([
        _decision(district=" a,b ", neighborhood="", lat_avg=1e-5, lon_avg=1e7,
                  first_event_ts=dt.datetime(2024, 1, 1, 10, 1, 2, 345678)),
        _decision(type='q"x', lat_avg=None),
    ], DECISION_SCHEMA)
    lines = sorted(r[0] for r in df.select(csv_sink.decision_line(df)).collect())
    assert lines[0].startswith('2024-01-01T06:00:00.000-04:00,2024-01-01T06:10:00.000-04:00,"a,b","",outage,2,0,'
                               '2024-01-01T06:01:02.345-04:00,')
    assert lines[0].endswith(",1.0E-5,1.0E7,consensus_new")
    assert ',"q\\"x",' in lines[1] and ",,-3.5," in lines[1]
