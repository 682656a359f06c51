"""Near-duplicate vectors by cosine similarity, found by a dual traversal of cover trees.

Unit vectors lie within a distance of sqrt(2 - 2 * cosine). The vectors are dealt out to
parts around a few pivots, and each part gets a cover tree: nested levels of centres whose
radii halve, every vector belonging to a centre at each level. Two trees are traversed
together from the top: a pair of nodes is given up when their centres are further apart than
the distance sought plus both covering radii, else its children are compared, down to the
vectors, whose cosine is calculated in double precision. No pair above the threshold is missed.

Equal vectors are compared once. Pairs of parts that the pivots' covering radii rule out are
never brought together; a part has a bounded number of vectors, however common they are.
Vectors of different lengths have no cosine, so each length has pivots and parts of its own.

Vectors that are null or zero, or hold a null or non-finite component link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.components import components
from civicpulse.llm.sampling import about
from civicpulse.llm.simhash import spanning_links
from civicpulse.plans.scratch import checkpointed

# A part has at most so many vectors, or a 16th of all if that is more: every vector is sent to each part that
# may hold similar ones. It never has more than so many numbers in them (16 MB).
PART_ROWS = 8_192
PART_NUMBERS = 1 << 21
MOST_PIVOTS = 256
PIVOT_SAMPLE = 4_000
# Wider nodes would mostly hold vectors that only chance brought together, and have to be opened for nearly every other.
RADII = (0.5, 0.25, 0.125)
# Pairs of vectors whose distance is calculated at once.
PAIRS_AT_ONCE = 1 << 16
# Vectors of one side that are measured against as many of the other at once.
_BLOCK = 512
_ROUNDING = 1e-6


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of length 1."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers have no room
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (x @ y.T)))


def _note_nearest(x: np.ndarray, centres: np.ndarray, first: int, similar: np.ndarray, found: np.ndarray) -> None:
    """Where one of ``centres``, numbered from ``first``, is more similar than what ``similar`` holds, note it and its number."""
    for at in range(0, len(centres), _BLOCK):
        block = x @ centres[at : at + _BLOCK].T
        nearest = block.argmax(axis=1)
        cosine = block[np.arange(len(x)), nearest]
        better = cosine > similar
        similar[better], found[better] = cosine[better], first + at + nearest[better]


def spread_centres(x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres further than ``radius`` from each other that reach every vector within it, the first one among
    them; and for each vector the position of its nearest centre. Vectors are measured against centres only, once."""
    x, least = x.astype(np.float32), 1 - radius**2 / 2
    chosen, known = np.empty(0, np.int64), []
    similar, found = np.full(len(x), -2, np.float32), np.zeros(len(x), np.int64)
    blocks = [slice(at, at + _BLOCK) for at in range(0, len(x), _BLOCK)]
    for block in blocks:
        _note_nearest(x[block], x[chosen], 0, similar[block], found[block])
        known.append(len(chosen))
        rest = np.flatnonzero(similar[block] < least)
        near, uncovered, new = x[block][rest] @ x[block][rest].T >= least, np.ones(len(rest), bool), []
        for i in range(len(rest)):
            if uncovered[i]:
                new.append(i)
                uncovered &= ~near[i]
        chosen = np.append(chosen, block.start + rest[new])
    for block, first in zip(blocks, known):
        _note_nearest(x[block], x[chosen[first:]], first, similar[block], found[block])
    found = chosen[found]
    found[chosen] = chosen
    return chosen, found


def build_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and level: the number of its centre, and the radius it covers as a centre itself.

    A centre stays one at all finer levels, and a vector's centre is one of those below the
    centre it had before.
    """
    centres = np.zeros((len(x), len(RADII)), np.int32)
    above = np.zeros(len(x), np.int32)
    for level, radius in enumerate(RADII):
        order = np.argsort(above, kind="stable")
        nodes, starts = np.unique(above[order], return_index=True)
        centres[:, level] = np.arange(len(x))
        for node, members in zip(nodes.tolist(), np.split(order, starts[1:])):
            if len(members) > 1:
                members = np.append(node, members[members != node])
                centres[members, level] = members[spread_centres(x[members], radius)[1]]
        above = centres[:, level]
    covers = np.zeros((len(x), len(RADII)))
    for level in range(len(RADII)):
        similar = np.einsum("ij,ij->i", x, x[centres[:, level]])
        np.maximum.at(covers[:, level], centres[:, level], np.sqrt(np.maximum(0, 2 - 2 * similar)))
    return centres, covers


def tree_pairs(x: np.ndarray, left: tuple, y: np.ndarray, right: tuple, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of a vector in ``x`` and one in ``y`` whose cosine is at least ``cosine``.

    ``left`` and ``right`` are the trees of ``x`` and ``y`` as ``build_tree`` returns them.
    """
    reach = sqrt(max(0.0, 2 - 2 * cosine)) + _ROUNDING
    (cx, rx), (cy, ry) = left, right
    below = [(_below(cx, level), _below(cy, level)) for level in range(1, len(RADII) + 1)]
    for a, b in _near_tops(x, cx[:, 0], rx[:, 0], y, cy[:, 0], ry[:, 0], reach):
        pending = [(1, a, b)]
        while pending:
            level, a, b = pending.pop()
            if len(a) > PAIRS_AT_ONCE:
                pending += [(level, a[k : k + PAIRS_AT_ONCE], b[k : k + PAIRS_AT_ONCE]) for k in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            for a, b in _children(a, b, *below[level - 1]):
                similar = np.einsum("ij,ij->i", x[a], y[b])
                if level == len(RADII):
                    yield a[similar >= cosine], b[similar >= cosine]
                else:
                    apart = np.sqrt(np.maximum(0, 2 - 2 * similar))
                    near = apart <= reach + rx[a, level] + ry[b, level]
                    if near.any():
                        pending.append((level + 1, a[near], b[near]))


def _near_tops(x: np.ndarray, cx: np.ndarray, rx: np.ndarray, y: np.ndarray, cy: np.ndarray, ry: np.ndarray,
               reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of top nodes that are no further apart than ``reach`` and both covering radii, some PAIRS_AT_ONCE at a time.

    Where vectors are spread out, most are top nodes, so this is most of the work. It takes one product and one
    comparison in single precision for each pair, with room for their rounding; cosines are calculated in double later.
    """
    def tops(x: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        nodes = np.unique(centres)
        nodes = nodes[np.argsort(radii[nodes], kind="stable")]  # a block's largest radius holds for all of its nodes
        parts = [nodes[at : at + _BLOCK] for at in range(0, len(nodes), _BLOCK)]
        return [(part, x[part].astype(np.float32), radii[part]) for part in parts]

    rounding = (x.shape[1] + 4) * float(np.finfo(np.float32).eps)
    right, found, count = tops(y, cy, ry), [], 0
    for a, u, ra in tops(x, cx, rx):
        for b, v, rb in right:
            similar = u @ v.T
            at = np.flatnonzero(similar >= np.float32(1 - (reach + ra[-1] + rb[-1]) ** 2 / 2 - rounding))
            if len(at):
                i, j = np.divmod(at, len(b))
                near = similar[i, j] >= 1 - (reach + ra[i] + rb[j]) ** 2 / 2 - rounding
                found.append((a[i[near]], b[j[near]]))
                count += len(found[-1][0])
                if count >= PAIRS_AT_ONCE:
                    yield tuple(map(np.concatenate, zip(*found)))
                    found, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*found)))


def _below(centres: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a level by their centre above, and where those of each centre begin; the vectors are below the last level."""
    nodes = np.arange(len(centres)) if level == len(RADII) else np.unique(centres[:, level])
    parents = centres[nodes, level - 1]
    order = np.argsort(parents, kind="stable")
    return nodes[order], np.searchsorted(parents[order], np.arange(len(centres) + 1))


def _children(a: np.ndarray, b: np.ndarray, left: tuple, right: tuple) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of children of the node pairs a, b, at most about PAIRS_AT_ONCE at a time; ``left`` and ``right`` are from ``_below``."""
    (left, lx), (right, ry) = left, right
    nx, ny = lx[a + 1] - lx[a], ry[b + 1] - ry[b]
    sizes = nx.astype(np.int64) * ny
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < total[-1]:
        k = np.arange(at, min(at + PAIRS_AT_ONCE, total[-1]))
        pair = np.searchsorted(total, k, "right") - 1
        within = k - total[pair]
        yield left[lx[a[pair]] + within // ny[pair]], right[ry[b[pair]] + within % ny[pair]]
        at += PAIRS_AT_ONCE


def choose_pivots(x: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the furthest from those before."""
    chosen, nearest = [0], distances(x, x[:1])[:, 0]
    while len(chosen) < min(count, len(x)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """``<key>, n_links, component``: for each row, how many others are at least ``cosine`` similar, and the
    smallest key reachable over such links. ``key`` must be a distinct, non-null integer."""
    spark = rows.sparkSession
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    plain = (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists("vector", lambda v: v != 0)
    equal = checkpointed(rows.where(plain).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    if equal.isEmpty():
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    near, parts = deal_out(equal, cosine)
    kind = dict(equal.dtypes)["vector"]
    tree = f"part int, sub int, id long, copies long, vector {kind}, centres array<int>, covers array<double>"

    def plant(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        centres, covers = build_tree(unit_rows(table["vector"]))
        return (table.select(["part", "sub", "id", "copies", "vector"]).append_column("centres", pa.array(centres.tolist(), pa.list_(pa.int32())))
                .append_column("covers", pa.array(covers.tolist(), pa.list_(pa.float64()))))

    trees = checkpointed(parts.groupBy("part", "sub").applyInArrow(plant, tree))
    near = F.broadcast(spark.createDataFrame(near, "part int, other int, subs int"))  # MOST_PIVOTS squared rows a length at most
    mine, theirs = F.struct("part", "sub"), F.struct(F.col("other").alias("part"), F.col("other_sub").alias("sub"))
    cells = (trees.join(near, "part").withColumn("other_sub", F.explode(F.sequence(F.lit(0), F.col("subs") - 1)))
             .select(F.least(mine, theirs).alias("low"), F.greatest(mine, theirs).alias("high"), (mine <= theirs).alias("first"),
                     "id", "copies", "vector", "centres", "covers"))

    def compare(table: pa.Table) -> pa.Table:
        low, high = table["low"][0], table["high"][0]
        first = table["first"].to_numpy()
        sides = [_tree(table.filter(pa.array(first)))]
        sides.append(sides[0] if low == high else _tree(table.filter(pa.array(~first))))
        (ids, copies, x, left), (other, others, y, right) = sides
        links, found = [np.zeros(len(ids), np.int64), np.zeros(len(other), np.int64)], []
        if len(ids) and len(other):
            for a, b in tree_pairs(x, left, y, right, cosine):
                if low == high:
                    a, b = a[a != b], b[a != b]
                np.add.at(links[0], a, others[b])
                if low != high:
                    np.add.at(links[1], b, copies[a])
                found.append(spanning_links(len(ids) + len(other), [(a, b + len(ids) * (low != high))]))
        both = np.concatenate([ids, other]) if low != high else ids
        a, b = spanning_links(len(ids) + len(other), found)
        counts = np.concatenate(links) if low != high else links[0]
        some = counts > 0
        return pa.table({"a": np.concatenate([both[some], both[a]]), "b": pa.array([None] * int(some.sum()) + both[b].tolist(), pa.int64()),
                         "links": np.concatenate([counts[some], np.zeros(len(a), np.int64)])})

    pairs = checkpointed(cells.groupBy("low", "high").applyInArrow(compare, "a long, b long, links long"))
    links = pairs.where("b is null").groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    groups = components(pairs.where("b is not null").select("a", "b"))
    known = (equal.join(links, F.col("id") == F.col("linked"), "left").join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    return (rows.join(known, F.when(plain, F.col("vector")) == F.col("same"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))


def _tree(table: pa.Table) -> tuple:
    """Keys, copies, unit vectors and tree of one side, in the order in which the tree was built."""
    if not len(table):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 1)), None
    table = table.sort_by("id")
    shape = (len(table), len(RADII))
    centres, covers = (table[n].combine_chunks().flatten().to_numpy().reshape(shape) for n in ("centres", "covers"))
    return table["id"].to_numpy(), table["copies"].to_numpy(), unit_rows(table["vector"]), (centres, covers)


def deal_out(equal: DataFrame, cosine: float) -> tuple[list[tuple[int, int, int]], DataFrame]:
    """Split the vectors of each length into parts of bounded size around at most MOST_PIVOTS pivots.

    Returns the pairs of pivots whose vectors may be similar, with the number of parts of the
    second, and ``equal`` with its pivot ``part`` and the part ``sub`` there.
    """
    spark, length = equal.sparkSession, F.size("vector")
    counts = {r["length"]: r["count"] for r in equal.groupBy(length.alias("length")).count().collect()}
    pivots, firsts, parts, most = {}, {}, 0, {}  # a length without pivots is one part
    for size, count in sorted(counts.items()):
        rows = min(max(PART_ROWS, count // 16), max(1, PART_NUMBERS // size))
        if count > 2 * rows:
            sample = about(equal.where(length == size).select("id", "vector"), "id", PIVOT_SAMPLE).toArrow().sort_by("id")["vector"]
            if len(sample):
                pivots[size] = choose_pivots(unit_rows(sample), min(MOST_PIVOTS, ceil(count / (2 * rows))))
        firsts[size] = parts
        parts += len(pivots.get(size, "1"))
        most |= dict.fromkeys(range(firsts[size], parts), rows)

    @F.arrow_udf("part int, distance double")
    def nearest(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        part, distance = np.zeros(len(sizes), np.int32), np.zeros(len(sizes))
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            part[at] = firsts[size]
            if size in pivots:
                apart = distances(unit_rows(vectors.take(pa.array(at))), pivots[size])
                part[at] += apart.argmin(axis=1).astype(np.int32)
                distance[at] = apart.min(axis=1)
        return pa.StructArray.from_arrays([pa.array(part), pa.array(distance)], ["part", "distance"])

    placed = checkpointed(equal.withColumn("nearest", nearest("vector")).select("id", "copies", "vector", "nearest.*"))
    spread = {r["part"]: (r["radius"], ceil(r["count"] / most[r["part"]])) for r in
              placed.groupBy("part").agg(F.max("distance").alias("radius"), F.count("*").alias("count")).collect()}
    reach, near = sqrt(max(0.0, 2 - 2 * cosine)) + _ROUNDING, []
    for size, first in firsts.items():
        between = distances(pivots[size], pivots[size]) if size in pivots else np.zeros((1, 1))
        own = [first + k for k in range(len(between)) if first + k in spread]
        near += [(p, q, spread[q][1]) for p in own for q in own
                 if p == q or between[p - first, q - first] <= spread[p][0] + spread[q][0] + reach]
    subs = F.broadcast(spark.createDataFrame([(p, count) for p, (_, count) in spread.items()], "part int, subs int"))
    return near, (placed.drop("distance").join(subs, "part")
                  .withColumn("sub", F.pmod(F.xxhash64("id"), F.col("subs")).cast("int")).drop("subs"))
