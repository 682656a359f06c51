import pytest
from pyspark.sql import functions as F

from civicpulse.operators import zones as Z
from civicpulse.sources.zones import load_zone_catalog, zone_data_lines

LINES = [
    ("a.csv", 1, "DISTRITO,Barrio,lat_min,lat_max,lon_min,lon_max"),
    ("a.csv", 2, "   "),
    ("a.csv", 3, "  D1 ,  N 1 , 1.0 , 2.0 , 10.0 , 11.0 "),
    ("a.csv", 4, "D1,N2,2.0,3.0,10.0,11.0,extra"),
    ("a.csv", 5, "a,b,1,2,3"),
    ("a.csv", 6, "a,b,1,2,3,"),
    ("a.csv", 7, "D2,N3,5,6,5,6,"),
    ("a.csv", 8, "distrito,barrio,lat_min,lat_max,lon_min,lon_max"),
    ("b.csv", 1, "D3,N4,7,8,7,8"),
    ("b.csv", 2, "D3,N4,7,8,7,8"),
    ("b.csv", 3, ""),
]


def test_zone_lines_and_catalog(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, value string")
    kept = sorted((r["file_name"], r["line_no"]) for r in zone_data_lines(lines).collect())
    assert kept == [("a.csv", 3), ("a.csv", 4), ("a.csv", 7), ("a.csv", 8), ("b.csv", 1), ("b.csv", 2)]
    with pytest.raises(Exception):
        load_zone_catalog(lines).collect()  # line 8 of a.csv has a bound that is not a number
    good = lines.where(~((F.col("file_name") == "a.csv") & (F.col("line_no") == 8)))
    zones = sorted(tuple(r) for r in load_zone_catalog(good).collect())
    assert zones[0] == ("D1", "N 1", 1.0, 2.0, 10.0, 11.0)
    assert ("D3", "N4", 7.0, 8.0, 7.0, 8.0) in zones and len(zones) == 5


def test_empty_catalog_fails(spark):
    lines = spark.createDataFrame([("a.csv", 1, "distrito,barrio,a,b,c,d")], "file_name string, line_no int, value string")
    with pytest.raises(ValueError):
        load_zone_catalog(lines)


def _zones(spark, rows):
    return spark.createDataFrame(rows, "district string, neighborhood string, lat_min double, lat_max double, lon_min double, lon_max double")


def test_locate_and_outside_against_brute_force(spark):
    rows = [("D", f"N{i}", i * 1.0, i + 1.0, 0.0, 1.0) for i in range(5)] + [("D", "N0", 10.0, 11.0, 10.0, 11.0)]
    rows += [("E", f"M{i}", 30.0 + i, 30.5 + i, 30.0, 30.5) for i in range(4)] + [("Z", "big", 2.5, 200.0, 0.5, 150.0)]
    zones = _zones(spark, rows)
    pts = [(0.5, 0.5, "D", "N0"), (1.0, 1.0, "D", "N0"), (10.5, 10.5, "D", "N0"), (20.0, 20.0, "D", "N0"),
           (2.5, 0.2, "X", "Y"), (4.99, 0.99, "D", "N4"), (0.5, 0.5, "D", "N3")]
    points = spark.createDataFrame(pts, "incident_lat double, incident_lon double, district string, neighborhood string")
    got = sorted((r["incident_lat"], r["incident_lon"], r["zone_neighborhood"]) for r in Z.locate_points(points, zones).collect())
    want = []
    for lat, lon, _, _ in pts:
        hits = [z[1] for z in rows if z[2] <= lat <= z[3] and z[4] <= lon <= z[5]]
        want += [(lat, lon, h) for h in hits] or [(lat, lon, None)]
    assert got == sorted(want, key=lambda r: (r[0], r[1], r[2] or ""))
    outside = sorted((r["incident_lat"], r["neighborhood"]) for r in Z.points_outside_named_zone(points, zones).collect())
    assert outside == [(0.5, "N3"), (20.0, "N0")]
    far = spark.createDataFrame([(150.0, 100.0, "Z", "big"), (30.25, 30.25, "E", "M0")],
                                "incident_lat double, incident_lon double, district string, neighborhood string")
    got_far = sorted((r["incident_lat"], r["zone_neighborhood"]) for r in Z.locate_points(far, zones).collect())
    assert got_far == [(30.25, "M0"), (30.25, "big"), (150.0, "big")]


def test_overlaps_against_brute_force(spark):
    rows = [("A", "a", 0.0, 1.0, 0.0, 1.0), ("A", "b", 1.0, 2.0, 0.0, 1.0), ("B", "c", 5.0, 6.0, 5.0, 6.0),
            ("A", "a", 7.0, 8.0, 7.0, 8.0), ("C", "d", 0.5, 0.6, 0.5, 0.6), ("C", "d", 0.5, 0.6, 0.5, 0.6),
            ("Z", "big", 5.5, 300.0, 5.5, 90.0), ("Y", "inv", 3.0, 2.0, 3.0, 4.0)]
    got = sorted(tuple(r) for r in Z.overlapping_zone_pairs(_zones(spark, rows)).collect())
    distinct = sorted(set(rows))
    want = set()
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            meets = max(a[2], b[2]) <= min(a[3], b[3]) and max(a[4], b[4]) <= min(a[5], b[5])
            same = a[:2] == b[:2]
            if meets or same:
                want.add((a[0], a[1], b[0], b[1], same))
    assert got == sorted(want)
