"""The clean report table: against SQL, loaded again, and loaded in parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.plans.reports import unparseable_reports
from civicpulse.plans.reports_sql import REPORT_TABLE_LOAD_SQL
from civicpulse.plans.sinks import report_table_load
from civicpulse.sinks.report_table import load_reports, read_quarantine, read_reports
from tests.compare import assert_same
from tests.conftest import tables
from tests.records import UTC, frame, record, report


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matches_sql_and_a_second_load_changes_nothing(spark, workdir, dataset):
    folder = tables(dataset)
    sql = f"SELECT * REPLACE (reporter.id AS reporter) FROM ({REPORT_TABLE_LOAD_SQL})"
    for _ in range(2):
        loaded = report_table_load(spark, folder, table_dir=workdir)
        assert_same(loaded.withColumn("reporter", F.col("reporter.id")), sql, folder)
    lost = unparseable_reports(spark, folder).distinct()
    held = read_quarantine(spark, workdir).drop("value")
    assert held.count() == lost.count() and held.exceptAll(lost).count() == 0


def _row(id_, seconds, offset, at="2024-01-01T10:00:00Z", type_="Bache"):
    return record(report(report_id=id_, at=at, type_=type_), dt.datetime(2024, 1, 1, 10, tzinfo=UTC) + dt.timedelta(seconds=seconds), offset)


def test_later_loads_replace_later_copies_and_respell_names(spark, workdir):
    # Made-up reports: copies of one id on two days, a spelling that becomes the commonest, and reports without an id.
    first = [_row("a", 50, 5, at="2024-01-02T10:00:00Z"), _row("b", 1, 1, type_="bache"), _row("b", 1, 1, type_="bache"),
             _row(None, 2, 2, type_="Bache "), record("{", dt.datetime(2024, 1, 1, tzinfo=UTC), 9)]
    second = [_row("a", 10, 3), _row("b", 60, 7, at="2024-01-03T10:00:00Z"), _row("c", 4, 4), _row(None, 2, 2, type_="Bache "), _row("d", 5, 8)]
    load_reports(frame(spark, first), workdir)
    before = {(r["report_id"], r["offset"], str(r["day"]), r["type"]) for r in read_reports(spark, workdir).collect()}
    assert before == {("a", 5, "2024-01-02", "Bache"), ("b", 1, "2024-01-01", "Bache"), (None, 2, "2024-01-01", "Bache")}
    for _ in range(2):
        load_reports(frame(spark, second), workdir)
        rows = read_reports(spark, workdir).collect()
        assert sorted((r["report_id"] or "", r["offset"], str(r["day"]), r["type"]) for r in rows) == [
            ("", 2, "2024-01-01", "Bache"), ("a", 3, "2024-01-01", "Bache"), ("b", 1, "2024-01-01", "Bache"),
            ("c", 4, "2024-01-01", "Bache"), ("d", 8, "2024-01-01", "Bache")]
    assert read_quarantine(spark, workdir).count() == 1
    load_reports(frame(spark, first + second), f"{workdir}/once")
    assert read_reports(spark, f"{workdir}/once").exceptAll(read_reports(spark, workdir)).count() == 0


def test_a_new_commonest_spelling_reaches_days_without_new_reports(spark, workdir):
    load_reports(frame(spark, [_row("a", 0, 0, type_="ruido")]), workdir)
    load_reports(frame(spark, [_row(i, 1, ord(i), at="2024-01-05T00:00:00Z", type_="Ruido") for i in "bc"]), workdir)
    assert {(str(r["day"]), r["type"]) for r in read_reports(spark, workdir).collect()} == {("2024-01-01", "Ruido"), ("2024-01-05", "Ruido")}
