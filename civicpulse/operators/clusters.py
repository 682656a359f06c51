"""Groups of reports that lie close together in place and time, directly or through others.

Positions become points in space, in metres from the earth's centre. Distances between points
are then straight lines, the date line and the poles are places like any other, and a grid of
cubes needs no correction.

Reports of one type in the same cube and 10-minute slot are always linked: a cube's longest
diagonal is shorter than the greatest distance. So cells are grouped instead of reports, and a
spot with any number of reports costs no more than one with a few. Two cells are linked if one
report of each is close enough to the other. That mostly follows from the boxes around their
reports. Where it doesn't, both cells are split into smaller cubes and only pairs that still
leave it open are split further, down to cubes of two millimetres.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.components import components
from civicpulse.plans.scratch import checkpointed

EARTH_METRES = 6_371_000
GREATEST_METRES = 200
GREATEST_SECONDS = 600

AXES = ("x", "y", "z")
# Cubes have this share of the greatest distance as their side, just below one over the root of three.
_SIDE = 0.57
# Each split makes 16 cubes out of one along every axis; after four of them the side is below 2 mm for 200 m.
_SPLIT_BITS, _SPLITS = 4, 4
# Neighbours are looked up in blocks of this many greatest distances.
_BLOCK = 5
_BOX = [*(f"{a}_{end}" for a in AXES for end in ("min", "max")), "t_min", "t_max"]


def _box() -> list[Column]:
    return [f(a).alias(f"{a}_{end}") for a in (*AXES, "t") for end, f in (("min", F.min), ("max", F.max))]


def _squares(terms: list[Column]) -> Column:
    return sum((t * t for t in terms[1:]), terms[0] * terms[0])


def _decided(pairs: DataFrame, metres: float, seconds: int) -> DataFrame:
    """Pairs of boxes ``a`` and ``b`` that can hold a link, with ``sure``: whether they do."""
    apart = [F.greatest(F.lit(0.0), F.col(f"a.{x}_min") - F.col(f"b.{x}_max"), F.col(f"b.{x}_min") - F.col(f"a.{x}_max")) for x in AXES]
    across = [F.greatest(F.col(f"a.{x}_max") - F.col(f"b.{x}_min"), F.col(f"b.{x}_max") - F.col(f"a.{x}_min")) for x in AXES]
    # b's slot is that of a, where all times are close enough, or the next one.
    in_time = F.col("b.t_min") - F.col("a.t_max") <= seconds * 1_000_000
    return pairs.where(in_time & (_squares(apart) <= metres**2)).withColumn("sure", _squares(across) <= metres**2)


def with_clusters(reports: DataFrame, kind: str = "type", metres: float = GREATEST_METRES,
                  seconds: int = GREATEST_SECONDS) -> DataFrame:
    """``reports`` with ``cluster``, a number that linked reports share.

    Input: ``event_ts``, ``incident_lat`` and ``incident_lon`` without nulls, and the column
    ``kind``, which linked reports have in common. Repeated rows are in one cluster.
    """
    lat, lon = F.radians("incident_lat"), F.radians("incident_lon")
    places = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    limit = 2 * EARTH_METRES * math.sin(metres / (2 * EARTH_METRES))  # the straight line below the arc
    step = limit * _SIDE / (1 << _SPLIT_BITS * _SPLITS)
    rows = reports.withColumns({x: place * EARTH_METRES for x, place in places.items()} | {"t": F.unix_micros("event_ts")})
    rows = rows.withColumns({f"i{x}": F.floor(F.col(x) / step) for x in AXES} | {"slot": F.floor(F.col("t") / (seconds * 1_000_000))})

    def cube(splits: int) -> list[Column]:
        return [F.shiftright(f"i{x}", _SPLIT_BITS * (_SPLITS - splits)).alias(f"i{x}") for x in AXES]

    rows = checkpointed(rows.withColumn("cell", F.struct(kind, "slot", *cube(0))))
    cells = checkpointed(rows.groupBy("cell").agg(*_box()).withColumn("id", F.monotonically_increasing_id()))
    block = limit * _BLOCK

    def blocks(x: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(f"{x}_min") - (1 + _SIDE) * limit) / block), F.floor((F.col(f"{x}_max") + limit) / block)))

    near = cells.select(F.col("cell")[kind].alias("kind"), "id", *_BOX, "cell.slot")
    near = near.withColumns({"own": F.col("slot"), "slot": F.explode(F.array("slot", F.col("slot") + 1))})
    for x in AXES:
        near = near.withColumn(f"b{x}", blocks(x))
    home = cells.select(F.col("cell")[kind].alias("kind"), "cell.slot",
                        *[F.floor(F.col(f"{x}_min") / block).alias(f"b{x}") for x in AXES], F.struct("id", *_BOX).alias("b"))
    meet = F.struct("kind", "slot", *[f"b{x}" for x in AXES])
    pairs = (near.select(meet.alias("at"), F.struct("id", *_BOX).alias("a"), (F.col("slot") > F.col("own")).alias("later")).join(home.select(meet.alias("at"), "b"), "at")
             .where("later or a.id < b.id"))
    found = checkpointed(_decided(pairs, limit, seconds).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), "sure"))
    links = found.where("sure").select("a", "b")
    # Pairs of cells, and of the cubes in them, that may or may not be linked; at first a cell is its own cube.
    still_open = found.where("not sure").select("a", "b", F.col("a").alias("cube_a"), F.col("b").alias("cube_b"))
    numbered = None
    for splits in range(1, _SPLITS + 1):
        still_open = checkpointed(still_open.join(links.distinct(), ["a", "b"], "left_anti"))
        if still_open.isEmpty():
            break
        if numbered is None:
            numbered = checkpointed(rows.join(cells.select("cell", "id"), "cell")
                                    .join(still_open.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
                                    .select("id", *AXES, "t", *[f"i{x}" for x in AXES]))
        boxes = numbered.groupBy("id", *cube(splits)).agg(*_box())
        parent = F.struct("id", *[F.shiftright(f"i{x}", _SPLIT_BITS).alias(f"i{x}") for x in AXES]) if splits > 1 else F.col("id")
        whole = F.struct("id", *[f"i{x}" for x in AXES])
        boxes = boxes.select(parent.alias("parent"), F.struct(whole.alias("cube"), *_BOX).alias("box"))
        pairs = (still_open.withColumnsRenamed({"a": "id_a", "b": "id_b"})
                 .join(boxes.select(F.col("parent").alias("cube_a"), F.col("box").alias("a")), "cube_a")
                 .join(boxes.select(F.col("parent").alias("cube_b"), F.col("box").alias("b")), "cube_b"))
        found = checkpointed(_decided(pairs, limit, seconds).select(
            F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.col("a.cube").alias("cube_a"), F.col("b.cube").alias("cube_b"),
            (F.col("sure") | F.lit(splits == _SPLITS)).alias("sure")))
        links = links.unionAll(found.where("sure").select("a", "b"))
        still_open = found.where("not sure").drop("sure")
    groups = components(links)
    cells = cells.join(groups, F.col("id") == F.col("node"), "left").select("cell", F.coalesce("component", "id").alias("cluster"))
    return rows.join(cells, "cell").select(*reports.columns, "cluster")
