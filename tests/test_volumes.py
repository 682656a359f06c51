"""Surge alerts and forecasts of the number of new reports, and map tiles and closures of decisions."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import decisions, decisions_sql, payloads, volumes, volumes_sql
from tests.compare import assert_same
from tests.conftest import tables
from tests.records import UTC, record, report, write_tables_dir

CASES = {
    "decision_closures": (lambda *a: payloads.decision_closures(*a).drop("body"), decisions_sql.DECISION_CLOSURES_SQL),
    "incident_map_tiles": (decisions.incident_map_tiles, decisions_sql.INCIDENT_MAP_TILES_SQL),
    "report_surge_alerts": (volumes.report_surge_alerts, volumes_sql.REPORT_SURGE_ALERTS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    assert_same(job(spark, tables(dataset)), sql, tables(dataset))


def test_closing_body_differs_only_in_status_and_end(spark):
    folder = tables("odd")
    ids = ["event_id", "body"]
    opened = {r["event_id"]: r["body"] for r in payloads.incident_payloads(spark, folder).select(*ids).collect()}
    closures = payloads.decision_closures(spark, folder).select(*ids, F.date_format("resolved_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("end"))
    checked = 0
    for row in closures.collect():
        before, after = json.loads(opened[row["event_id"]]), json.loads(row["body"])
        if before["status"] == "active":  # null and empty names can share an id
            assert list(after) == list(before)
            assert after == before | {"status": "closed", "end_ts_utc": row["end"], "description": before["description"].replace(
                "status=active", "status=closed", 1)}
            checked += 1
    assert checked


def test_each_zoom_level_has_all_decisions(spark):
    tiles = decisions.incident_map_tiles(spark, tables("sf0.001"))
    sums = tiles.groupBy("zoom").agg(F.sum("active"), F.sum("closed"), F.sum("reports")).drop("zoom").distinct()
    assert tiles.select("zoom").distinct().count() == 19 and sums.count() == 1


def test_forecast_beats_last_week(spark):
    folder = tables("sf0.01")
    found = volumes.report_volume_forecast(spark, folder).toPandas()
    assert not found.duplicated(["hour", "district"]).any() and (found["predicted"] >= 0).all()
    assert len(found) == 168 * found["district"].nunique()
    counts = volumes.hourly_new_reports(spark, folder, "district").toPandas().set_index(["hour", "district"])["reports"].to_dict()
    last_week = [counts.get((r.hour - dt.timedelta(days=7), r.district), 0) for r in found.itertuples()]
    assert [counts.get((r.hour, r.district), 0) for r in found.itertuples()] == found["actual"].tolist()
    assert ((found["predicted"] - found["actual"]) ** 2).sum() <= 0.75 * ((found["actual"] - last_week) ** 2).sum()


def test_forecast_knows_nothing_of_later_reports(spark, workdir):
    start = dt.datetime(2024, 3, 4, tzinfo=UTC)

    def rows(days):
        times = [start + dt.timedelta(days=d, hours=h) for d in days for h in (8, 9)]
        return [record(report(at=t.isoformat().replace("+00:00", "Z"), report_id=str(t), district="D"), t) for t in times]

    cutoff = start + dt.timedelta(days=7)
    alone = volumes.report_volume_forecast(spark, write_tables_dir(f"{workdir}/a", rows(range(7))), cutoff)
    later = volumes.report_volume_forecast(spark, write_tables_dir(f"{workdir}/b", rows(range(12))), cutoff)
    columns = ["hour", "district", "predicted"]
    assert sorted(alone.select(*columns).collect()) == sorted(later.select(*columns).collect())
    assert alone.agg(F.sum("actual")).first()[0] == 0 and later.agg(F.sum("actual")).first()[0] == 10
    assert {r["predicted"] for r in alone.collect()} == {0.0, 1.0}
    assert volumes.report_volume_forecast(spark, f"{workdir}/a", start).count() == 0
