"""Edge cases of stored text: line breaks, very long names, odd bounds, folders and repeated runs."""

import os
import time

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.reports import citizen_number, parse_event_time
from civicpulse.plans.decision_logs import decision_log_current_table
from civicpulse.plans.streams import source_report_stream
from civicpulse.schemas import DECISION_SCHEMA, MESSAGE_SCHEMA
from civicpulse.sinks import csv as csv_sink
from civicpulse.sources.decision_logs import parse_decision_lines
from civicpulse.sources.zones import load_zone_catalog
from civicpulse.streaming.catchup import _instant

LINES = "file_path string, file_modified timestamp, line_no int, value string"


def _line(name, count=1):
    return f"2025-09-22T06:00:00.000-04:00,2025-09-22T06:10:00.000-04:00,A,{name},T,{count},0,,,,,unattended"


@pytest.mark.parametrize("quote", ["", '"'])
def test_names_of_any_length_are_read(spark, quote):
    name = "x" * 100_000
    lines = spark.createDataFrame([("/r/f.csv", None, 2, _line(f"{quote}{name}{quote}"))], LINES)
    assert parse_decision_lines(lines).first()["neighborhood"] == name


def test_a_final_line_break_is_not_part_of_a_date_or_citizen_id(spark):
    row = spark.range(1).select(parse_event_time(F.lit("2025-10-06\n")), citizen_number(F.lit("cit-12\n"))).first()
    assert tuple(row) == (None, None)


@pytest.mark.parametrize("bound", ["NaN", "Infinity", "1d", ""])
def test_zone_bounds_must_be_decimal_numbers(spark, bound):
    lines = spark.createDataFrame([("z.csv", 2, f"A,B,{bound},2,3,4")], "file_name string, line_no int, value string")
    with pytest.raises(Exception, match="not a number"):
        load_zone_catalog(lines).collect()


def test_the_log_keeps_line_breaks_and_microseconds(spark, workdir):
    row = spark.createDataFrame([_row(spark)], DECISION_SCHEMA)
    csv_sink.write_decisions(row, f"{workdir}/log", options=csv_sink.LOG_CSV_OPTIONS)
    assert csv_sink.read_decisions(spark, f"{workdir}/log", csv_sink.LOG_CSV_OPTIONS).collect() == row.collect()


def _row(spark):
    at = spark.sql("SELECT timestamp'2025-10-06 10:00:00.123456'").first()[0]
    values = {"timestamp": at, "string": ' a\n"b", \\c ', "bigint": 2, "int": 2, "double": 0.5}
    return tuple(values[field.dataType.simpleString()] for field in DECISION_SCHEMA.fields)


def test_a_second_run_merges_into_the_current_table(spark, workdir):
    for run, names in enumerate((["one", "two"], ["two", "three"])):
        rows = [(f"/run{run}/f.csv", None, i + 2, _line(name, run + 1)) for i, name in enumerate(names)]
        spark.createDataFrame(rows, LINES).write.parquet(f"{workdir}/{run}/decision_files.parquet")
        table = decision_log_current_table(spark, f"{workdir}/{run}", f"{workdir}/current")
    assert {r["neighborhood"] for r in table.collect()} == {"one", "two", "three"}


def test_a_topic_stored_as_a_folder_is_read_as_a_stream(spark, workdir):
    rows = [(None, b"{}", "t", 0, i, None, 1) for i in range(20)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(4).write.parquet(f"{workdir}/report_messages.parquet")
    assert source_report_stream(spark, workdir).count() == 20


def test_instants_do_not_follow_the_local_clock(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Madrid")
    time.tzset()
    try:
        change = 1_774_746_000_000_000  # 2026-03-29 01:00 UTC, when clocks there go forward
        assert [_instant(change + d * 60_000_000).timestamp() for d in (-15, 0, 15)] == [change / 1e6 + 60 * d for d in (-15, 0, 15)]
    finally:
        monkeypatch.setenv("TZ", os.environ.get("TZ_BEFORE", "UTC"))
        time.tzset()
