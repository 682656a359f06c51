"""Round trips and brute-force checks for jobs without a SQL statement."""

import datetime as dt
import glob
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicpulse import schemas
from civicpulse.plans import decision_logs, reports, streams
from civicpulse.plans.sinks import report_publish
from civicpulse.sources.reports import parse_messages
from tests.conftest import tables
from tests.records import UTC, record, report, write_tables_dir

FIELDS = schemas.REPORT_FIELD_NAMES


def _odd_rows():
    t = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    # Made-up reports for the test: quotes, line breaks, emoji, nulls and a bare-string reporter.
    return [
        record(report(report_id='q"1', description='dice "hola"\ny\\z 🚧', at="2024-01-01T10:00:00Z"), t, 0, key="i1"),
        record(report(report_id="n2", district=None, lat=None, reporter=None), t, 1),
        record('{"report_id": "s3", "reporter": "cit-9", "ended_at": "x", "Type": "T"}', t, 2, key="k"),
        record('{"report_id": "s3", "reporter": "cit-9", "ended_at": "x", "Type": "T"}', t, 3, key="k"),
        record("{broken", t, 4),
        record(None, t, 5),
    ]


def _field_rows(df):
    return sorted((tuple(r) for r in df.select(*FIELDS).collect()), key=repr)


@pytest.mark.parametrize("source", ["built", "sf0.001", "odd"])
def test_encode_report_json_round_trip(spark, workdir, source):
    folder = write_tables_dir(f"{workdir}/t", _odd_rows()) if source == "built" else tables(source)
    encoded = reports.encode_report_json(spark, folder)
    parsed = encoded.select(F.from_json("json", schemas.REPORT_SCHEMA).alias("r")).select("r.*")
    original = parse_messages(spark.read.parquet(f"{folder}/report_messages.parquet"), keep=(),
                              with_event_time=False).where(F.col("report").isNotNull()) \
        .withColumn("lat", F.col("incident_lat")).withColumn("lon", F.col("incident_lon"))
    assert _field_rows(parsed) == _field_rows(original)
    keys = encoded.select(F.json_object_keys("json").alias("k")).distinct().collect()
    assert [r["k"] for r in keys] == [FIELDS]


def test_report_publish_round_trip(spark, workdir):
    folder = write_tables_dir(f"{workdir}/t", _odd_rows())
    published = report_publish(spark, folder)
    rows = published.select(F.col("key").cast("string").alias("k"),
                            F.from_json(F.col("value").cast("string"), schemas.REPORT_SCHEMA).alias("r")).collect()
    assert len(rows) == 4  # the broken and null records carry no report id
    for r in rows:
        assert r["k"] == r["r"]["incident_id"]
        assert r["r"]["lat"] == r["r"]["incident_lat"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reason_transitions_brute_force(spark, dataset):
    folder = tables(dataset)
    rows = decision_logs.parse_decision_lines(decision_logs.deduplicated_lines(spark, folder)).toPandas()
    want = {}
    keys = ["run", "window_start", "district", "neighborhood", "type"]
    rows = rows.sort_values(["file_modified", "file_path", "line_no"])
    for key, g in rows.groupby(keys, dropna=False, sort=False):
        reasons = list(g["decision_reason"])
        changes = sum(1 for a, b in zip(reasons, reasons[1:]) if not (a == b or (pd.isna(a) and pd.isna(b))))
        k = tuple(None if (isinstance(v, float) and v != v) or v is pd.NaT else v for v in key)
        totals = (g["new_count"] + g["end_count"]).dropna()
        want[k] = (len(g), reasons[0], reasons[-1], changes, None if totals.empty else int(totals.max()))
    got = decision_logs.decision_log_reason_transitions(spark, folder).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        k = tuple(None if (isinstance(v, float) and v != v) or v is pd.NaT else v
                  for v in (r.run, r.window_start, r.district, r.neighborhood, r.type))
        mt = None if pd.isna(r.max_total) else int(r.max_total)
        first = None if pd.isna(r.first_reason) else r.first_reason
        last = None if pd.isna(r.last_reason) else r.last_reason
        w = want[k]
        assert (r.rows, first, last, r.changes, mt) == (w[0], None if pd.isna(w[1]) else w[1],
                                                        None if pd.isna(w[2]) else w[2], w[3], w[4])


def test_topic_stream_reads_every_record_once(spark, workdir):
    folder = tables("odd")
    streamed = streams.source_report_stream(spark, folder, out_dir=f"{workdir}/out",
                                            checkpoint_dir=f"{workdir}/ckpt")
    stored = spark.read.parquet(f"{folder}/report_messages.parquet").select(*streams.RAW_COLUMNS)
    assert streamed.exceptAll(stored).count() == 0 and stored.exceptAll(streamed).count() == 0
    from civicpulse.plans.reports_sql import SOURCE_REPORT_STREAM_SQL
    from tests.compare import assert_same
    assert_same(streamed, SOURCE_REPORT_STREAM_SQL, folder)


def test_topic_streams_read_a_single_file_and_a_folder(spark, workdir):
    records = spark.read.parquet(f"{tables('odd')}/report_messages.parquet").limit(60)
    records.repartition(3).write.parquet(f"{workdir}/many/report_messages.parquet")
    records.coalesce(1).write.parquet(f"{workdir}/part")
    os.mkdir(f"{workdir}/one")
    shutil.copy(glob.glob(f"{workdir}/part/part-*")[0], f"{workdir}/one/report_messages.parquet")
    for layout in ("one", "many"):
        assert streams.source_report_stream(spark, f"{workdir}/{layout}").count() == 60
        progress = streams.stream_trigger(spark, f"{workdir}/{layout}", trigger_interval="0 seconds")
        assert progress.agg({"input_rows": "sum"}).first()[0] == 60


def test_report_labels_from_citizen_numbers(spark, workdir):
    t = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    rows = [
        record(report(report_id="a", kind="new", type_="Bache", reporter="cit-0042"), t, 0),
        record(report(report_id="b", kind="end", type_="Ruido", reporter="cit-12345"), t, 1),
        record(report(report_id="c", kind="new", type_="X", reporter="cit-0000"), t, 2),
        record(report(report_id="d", kind="NEW", type_="X", reporter="cit-1"), t, 3),
        record(report(report_id="e", kind="new", type_=None, reporter="cit-1"), t, 4),
        record(report(report_id="f", kind="new", type_="X", reporter="cit-1a"), t, 5),
        record(report(report_id="g", kind="end", type_="X", reporter=None), t, 6),
    ]
    folder = write_tables_dir(f"{workdir}/t", rows)
    got = {r["report_id"]: tuple(r)[1:] for r in reports.derive_report_labels(spark, folder).collect()}
    assert got == {
        "a": ("Reporte de Bache", "Ciudadano 42 reporta Bache", "open", "cit-0042"),
        "b": ("Cierre de Ruido", "Ciudadano 12345 indica fin de Ruido", "ended", "cit-12345"),
        "c": ("Reporte de X", "Ciudadano 0 reporta X", "open", "cit-0000"),
    }
