"""Clusters of reports against a comparison of all pairs."""

import datetime as dt

import numpy as np
import pytest

from civicpulse.operators.clusters import with_clusters
from civicpulse.plans.incidents import cluster_summary, incident_clusters, trackable_reports
from tests.conftest import tables

START = dt.datetime(2024, 1, 1)
SCHEMA = "n long, type string, event_ts timestamp, incident_lat double, incident_lon double, cluster_name string"


def _all_pairs(rows):
    """The number of the smallest report in each report's group, by great-circle distance."""
    kind = np.array([r[1] for r in rows])
    t = np.array([(r[2] - START).total_seconds() for r in rows])
    lat, lon = np.radians([r[3] for r in rows]), np.radians([r[4] for r in rows])
    h = (np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    linked = (2 * 6_371_000 * np.arcsin(np.sqrt(h)) <= 200) & (abs(t[:, None] - t) <= 600) & (kind[:, None] == kind)
    group = np.arange(len(rows))
    while True:
        least = np.where(linked, group, len(rows)).min(axis=1)
        if (least == group).all():
            return group
        group = least


def _groups(labels):
    found = {}
    for i, label in enumerate(labels):
        found.setdefault(label, []).append(i)
    return sorted(map(tuple, found.values()))


# A city, both sides of the date line, a pole, and the meridian at the equator.
@pytest.mark.parametrize("lat,lon", [(40.4, -3.7), (-17.0, 180.0), (89.9995, 0.0), (0.001, 0.001)])
def test_equals_a_comparison_of_all_pairs(spark, lat, lon):
    random = np.random.default_rng(int(abs(lat)))
    spread = 0.012 / (1 if abs(lat) < 80 else 10)
    rows = []
    for n in range(500):
        x = lon + random.normal(0, spread) / max(np.cos(np.radians(lat)), 1e-4)
        y = min(90.0, lat + random.normal(0, spread))
        rows.append((n, str(random.choice(["A", "B"])), START + dt.timedelta(seconds=float(random.integers(0, 4_000))), float(y), float((x + 180) % 360 - 180), None))
    # Two crowded spots some 195 to 205 m apart, so that many pairs of their reports lie on either side of the limit.
    for k in range(2):
        for n in range(60):
            rows.append((len(rows), "C", START + dt.timedelta(seconds=int(random.integers(0, 500))),
                         float(min(90.0, lat - 0.05 + k * 0.0018 + random.uniform(0, 2e-5))), (lon + 180) % 360 - 180, None))
    rows += [(len(rows) + i, *rows[i][1:]) for i in range(20)]
    found = {r["n"]: r["cluster"] for r in with_clusters(spark.createDataFrame(rows, SCHEMA)).select("n", "cluster").collect()}
    assert _groups([found[n] for n in range(len(rows))]) == _groups(_all_pairs(rows))


def test_a_crowded_spot_is_one_cluster_and_no_reports_give_none(spark):
    spot = spark.range(200_000).selectExpr(
        "'T' AS type", "timestamp_seconds(1700000000 + id % 300) AS event_ts", "40 + (id % 1000) * 1e-7 AS incident_lat",
        "-3 + (id % 997) * 1e-7 AS incident_lon", "'D' AS district", "'N' AS neighborhood", "string(id % 7) AS reporter_id")
    row = cluster_summary(spot).collect()
    assert len(row) == 1 and (row[0]["reports"], row[0]["reporters"]) == (200_000, 7)
    assert cluster_summary(spot.limit(0)).count() == 0


def test_clusters_of_the_stored_reports(spark):
    folder = tables("odd")
    found = incident_clusters(spark, folder).collect()
    assert 0 < sum(r["reports"] for r in found) <= trackable_reports(spark, folder).count()
