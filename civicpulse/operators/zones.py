"""Point-in-box work between reports and the zone catalog.

Containment is an equi-join on a coarse grid: every zone box is listed under
each grid cell it touches, every point under the one cell that holds it, and
the exact inclusive bounds are checked on the candidates, so no candidate is
ever skipped. The grid step is the median box side (at least 1/64 of the
largest), so a typical box touches four cells and no box more than 65 x 65.
The catalog side is broadcast only after its row count is checked against a
limit; a larger catalog takes a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grid-listed zone rows up to which the catalog side is broadcast.
BROADCAST_ZONE_ROWS = 200_000


GRID_CELLS_PER_SIDE = 64


def _grid_step(zones: DataFrame) -> float:
    side = F.greatest(F.abs(F.col("lat_max") - F.col("lat_min")), F.abs(F.col("lon_max") - F.col("lon_min")))
    row = zones.select(F.percentile_approx(side, 0.5).alias("median"), F.max(side).alias("largest")).first()
    if row is None or row["largest"] is None or row["largest"] != row["largest"] or row["largest"] <= 0:
        return 1.0
    median = row["median"] if row["median"] and row["median"] > 0 else row["largest"]
    return float(max(median, row["largest"] / GRID_CELLS_PER_SIDE))


def _cell(c, step):
    return F.floor(c / F.lit(step)).cast("bigint")


def grid_zones(zones: DataFrame, step: float) -> DataFrame:
    """Zones repeated under every grid cell their closed box touches."""
    lat_lo = F.least("lat_min", "lat_max")
    lat_hi = F.greatest("lat_min", "lat_max")
    lon_lo = F.least("lon_min", "lon_max")
    lon_hi = F.greatest("lon_min", "lon_max")
    return (zones
            .withColumn("gy", F.explode(F.sequence(_cell(lat_lo, step), _cell(lat_hi, step))))
            .withColumn("gx", F.explode(F.sequence(_cell(lon_lo, step), _cell(lon_hi, step)))))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    if df.count() <= BROADCAST_ZONE_ROWS:
        return F.broadcast(df)
    return df


def contains(zone: DataFrame, lat, lon):
    return ((zone["lat_min"] <= lat) & (lat <= zone["lat_max"])
            & (zone["lon_min"] <= lon) & (lon <= zone["lon_max"]))


def locate_points(points: DataFrame, zones: DataFrame, lat: str = "incident_lat",
                  lon: str = "incident_lon") -> DataFrame:
    """Each point with every zone whose box holds it; one null row if none.

    Zone columns come back as ``zone_district`` and ``zone_neighborhood``.
    """
    distinct = zones.distinct()
    step = _grid_step(distinct)
    gridded = grid_zones(distinct, step).select(
        F.col("district").alias("zone_district"), F.col("neighborhood").alias("zone_neighborhood"),
        "lat_min", "lat_max", "lon_min", "lon_max", "gy", "gx")
    gridded = broadcast_if_small(gridded)
    keyed = points.withColumn("_gy", _cell(F.col(lat), step)).withColumn("_gx", _cell(F.col(lon), step))
    cond = ((keyed["_gy"] == gridded["gy"]) & (keyed["_gx"] == gridded["gx"])
            & contains(gridded, keyed[lat], keyed[lon]))
    joined = keyed.join(gridded, cond, "left")
    return joined.select(*[keyed[c] for c in points.columns],
                         gridded["zone_district"], gridded["zone_neighborhood"])


def points_outside_named_zone(points: DataFrame, zones: DataFrame, lat: str = "incident_lat",
                              lon: str = "incident_lon") -> DataFrame:
    """Points naming at least one catalog zone and lying inside none of them.

    Two joins against the small catalog (semi, then anti with containment);
    the point side is never shuffled when the catalog is broadcast.
    """
    distinct = broadcast_if_small(zones.distinct())
    names = ((points["district"] == distinct["district"])
             & (points["neighborhood"] == distinct["neighborhood"]))
    named = points.join(distinct, names, "left_semi")
    names2 = ((named["district"] == distinct["district"])
              & (named["neighborhood"] == distinct["neighborhood"]))
    return named.join(distinct, names2 & contains(distinct, named[lat], named[lon]), "left_anti")


def overlapping_zone_pairs(zones: DataFrame) -> DataFrame:
    """Unordered pairs of distinct zone rows whose closed boxes meet, or that
    share both names with different bounds.

    Candidate pairs come from equi-joins on grid cell and on names, never from
    a cross product.
    """
    distinct = zones.distinct()
    step = _grid_step(distinct)
    cols = ["district", "neighborhood", "lat_min", "lat_max", "lon_min", "lon_max"]
    g = grid_zones(distinct, step)
    a = g.select(*[F.col(c).alias(c + "_a") for c in cols], F.col("gy").alias("gy_a"), F.col("gx").alias("gx_a"))
    b = g.select(*[F.col(c).alias(c + "_b") for c in cols], F.col("gy").alias("gy_b"), F.col("gx").alias("gx_b"))
    key_a = F.struct(*[F.col(c + "_a") for c in cols])
    key_b = F.struct(*[F.col(c + "_b") for c in cols])
    meets = ((F.greatest("lat_min_a", "lat_min_b") <= F.least("lat_max_a", "lat_max_b"))
             & (F.greatest("lon_min_a", "lon_min_b") <= F.least("lon_max_a", "lon_max_b")))
    by_cell = a.join(b, (F.col("gy_a") == F.col("gy_b")) & (F.col("gx_a") == F.col("gx_b"))) \
               .where((key_a < key_b) & meets)
    na = distinct.select(*[F.col(c).alias(c + "_a") for c in cols])
    nb = distinct.select(*[F.col(c).alias(c + "_b") for c in cols])
    by_name = na.join(nb, (F.col("district_a") == F.col("district_b"))
                      & (F.col("neighborhood_a") == F.col("neighborhood_b"))).where(key_a < key_b)
    pair_cols = [c + s for s in ("_a", "_b") for c in cols]
    pairs = by_cell.select(*pair_cols).unionByName(by_name.select(*pair_cols)).distinct()
    same = (F.col("district_a") == F.col("district_b")) & (F.col("neighborhood_a") == F.col("neighborhood_b"))
    return pairs.select("district_a", "neighborhood_a", "district_b", "neighborhood_b",
                        same.alias("same_name"))
