import datetime as dt
import os

from pyspark.sql import functions as F

from civicpulse.plans import decision_logs
from civicpulse.schemas import DECISION_COLUMNS, DECISION_SCHEMA
from civicpulse.sinks import csv as csv_sink
from civicpulse.sinks import http as http_sink
from civicpulse.sinks import partitioned
from civicpulse.sources.decision_logs import parse_decision_lines


def _decisions(spark, days=(1, 2)):
    rows = []
    for d in days:
        ws = dt.datetime(2024, 1, d, 10, 0)
        rows.append((ws, ws + dt.timedelta(minutes=10), "D", 'N "q", x', "T", 1, 0, ws, ws, None, -3.5, "unattended"))
        rows.append((ws, ws + dt.timedelta(minutes=10), "D", "", None, 0, 2, ws, ws, 40.0, None, "resolved_only"))
    return spark.createDataFrame(rows, DECISION_SCHEMA)


def test_csv_append_reads_back(spark, workdir):
    df = _decisions(spark)
    csv_sink.append_decisions(df, f"{workdir}/csv")
    csv_sink.append_decisions(df, f"{workdir}/csv")
    files = [f for f in os.listdir(f"{workdir}/csv") if f.endswith(".csv")]
    assert all(open(f"{workdir}/csv/{f}").readline().strip() == ",".join(DECISION_COLUMNS) for f in files)
    back = csv_sink.read_decisions(spark, f"{workdir}/csv")
    assert back.count() == 2 * df.count()
    assert back.exceptAll(df.unionByName(df)).count() == 0


def test_parse_lines_like_the_writer(spark, workdir):
    df = _decisions(spark)
    lines = df.select(csv_sink.decision_line(df).alias("value")).withColumn("line_no", F.lit(2)) \
        .withColumn("file_path", F.lit("run/x.csv")).withColumn("file_modified", F.current_timestamp())
    parsed = parse_decision_lines(lines).select(*DECISION_COLUMNS)
    assert parsed.exceptAll(df).count() == 0 and df.exceptAll(parsed).count() == 0


def test_http_outcomes_with_injected_transport(spark, workdir):
    payloads = spark.createDataFrame([("ok", "{}"), ("bad", "{}"), ("boom", "{}")], "event_id string, body string")

    def fake(url, body, headers, timeout):
        # Made-up endpoint behavior for the test: success on one host, refusal elsewhere.
        assert headers["Content-Type"] == "application/json"
        if "ok" in url:
            return 201
        raise ConnectionError("refused")

    out = http_sink.post_payloads(payloads.where(F.col("event_id") == "ok"), "http://ok/", f"{workdir}/o1",
                                  transport=fake).collect()
    assert [(r["event_id"], r["status_code"], r["ok"]) for r in out] == [("ok", 201, True)]
    out = http_sink.post_payloads(payloads.where(F.col("event_id") == "boom"), "http://down/", f"{workdir}/o2",
                                  transport=fake).collect()
    assert out[0]["ok"] is False and out[0]["status_code"] is None and "refused" in out[0]["error"]
    out = http_sink.post_payloads(payloads.where(F.col("event_id") == "bad"), "http://x/", f"{workdir}/o3",
                                  transport=lambda *a: 503).collect()
    assert out[0]["status_code"] == 503 and out[0]["ok"] is False


def test_backfill_replaces_only_present_days(spark, workdir):
    out = f"{workdir}/hist"
    first = _decisions(spark, days=(1, 2)).withColumn("day", F.to_date("window_start"))
    partitioned.replace_days(first, out)
    second = _decisions(spark, days=(2, 3)).where(F.col("new_count") == 1).withColumn("day", F.to_date("window_start"))
    partitioned.replace_days(second, out)
    back = partitioned.read_days(spark, out)
    per_day = {r["day"].day: r["count"] for r in back.groupBy("day").count().collect()}
    assert per_day == {1: 2, 2: 1, 3: 1}


def test_replayed_files_and_current_upsert(spark, workdir):
    header = ",".join(DECISION_COLUMNS)
    line_a = "2024-01-01T06:00:00.000-04:00,2024-01-01T06:10:00.000-04:00,D,N,T,1,0,2024-01-01T06:01:00.000-04:00,2024-01-01T06:01:00.000-04:00,40.0,-3.0,unattended"
    line_b = line_a.replace(",1,0,", ",2,0,").replace("unattended", "consensus_new")
    t = lambda m: dt.datetime(2024, 1, 1, 11, m)
    rows = [("r1/f1.csv", t(1), 1, header), ("r1/f1.csv", t(1), 2, line_a),
            ("r1/f2.csv", t(2), 1, header), ("r1/f2.csv", t(2), 2, line_a),   # replay of f1
            ("r1/f3.csv", t(3), 1, header), ("r1/f3.csv", t(3), 2, line_b),
            ("r2/f4.csv", t(4), 1, header), ("r2/f4.csv", t(4), 2, line_a)]   # other run: not a replay
    lines = spark.createDataFrame(rows, "file_path string, file_modified timestamp, line_no int, value string")
    replays = [tuple(r) for r in decision_logs.replayed_files(lines).collect()]
    assert replays == [("r1/f2.csv", "r1/f1.csv", 2)]
    parsed = parse_decision_lines(lines)
    current = decision_logs.upsert_current(spark, parsed, f"{workdir}/cur", 0).collect()
    assert len(current) == 1 and current[0]["file_path"] == "r2/f4.csv"
    early = parsed.where(F.col("file_modified") <= t(2))
    late = parsed.where(F.col("file_modified") > t(2))
    decision_logs.upsert_current(spark, early, f"{workdir}/cur2", 0)
    stepwise = decision_logs.upsert_current(spark, late, f"{workdir}/cur2", 1).collect()
    assert [tuple(r) for r in stepwise] == [tuple(r) for r in current]


def test_decision_line_parser_edge_cases(spark):
    header = ",".join(DECISION_COLUMNS).upper()
    ts = "2025-09-22T06:00:00.000-04:00"
    lines = [
        ("runs/a/f.csv", 1, header),
        ("runs/a/f.csv", 2, ""),
        ("runs/a/f.csv", 3, f'{ts},{ts},"",,"say \\"hi\\", ok",1,0,{ts},{ts},19.5,-70.25,unattended'),
        ("runs/a/f.csv", 4, f'{ts},bad,D,"a\\\\b",T,x,2,{ts},{ts},north,,consensus_new'),
        ("plain.csv", 5, f"{ts},{ts},D,N,T,0,3,{ts},{ts},,,resolved_only"),
    ]
    df = spark.createDataFrame([(p, dt.datetime(2025, 9, 22, 11), n, v) for p, n, v in lines],
                               "file_path string, file_modified timestamp, line_no int, value string")
    rows = {r["line_no"]: r for r in parse_decision_lines(df).collect()}
    assert set(rows) == {3, 4, 5}
    r3 = rows[3]
    assert r3["run"] == "runs/a" and r3["district"] == "" and r3["neighborhood"] is None
    assert r3["type"] == 'say "hi", ok' and r3["new_count"] == 1 and r3["lat_avg"] == 19.5
    assert r3["window_start"] == dt.datetime(2025, 9, 22, 10, 0)
    r4 = rows[4]
    assert r4["window_end"] is None and r4["new_count"] is None and r4["end_count"] == 2
    assert r4["neighborhood"] == "a\\b" and r4["lat_avg"] is None and r4["decision_reason"] == "consensus_new"
    assert rows[5]["run"] == "" and rows[5]["lat_avg"] is None and rows[5]["end_count"] == 3


def test_client_keeps_its_connection_and_replaces_a_closed_one(monkeypatch):
    class Connection:
        """Stands in for a connection that the server closes after two requests; made up for the test."""
        opened = []

        def __init__(self, server, timeout):
            self.requests, self.status = [], 201
            self.opened.append(self)

        def request(self, method, target, body, headers):
            if len(self.requests) == 2:
                raise ConnectionResetError("closed")
            self.requests.append((method, target, body))

        def getresponse(self):
            return self

        def read(self):
            return b""

        def close(self):
            pass

    monkeypatch.setattr(http_sink.http.client, "HTTPConnection", Connection)
    client = http_sink.ApiClient()
    assert [client("http://receiver.test/incidents/?a=1", "ñ", {}, 1.0) for _ in range(3)] == [201] * 3
    assert [len(c.requests) for c in Connection.opened] == [2, 1]
    assert Connection.opened[1].requests == [("POST", "/incidents/?a=1", "ñ".encode())]
