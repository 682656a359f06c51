"""WARC round trips across any cut, and vector groups against a full comparison."""

import gzip
import io

import numpy as np
import pyarrow as pa
import pytest

from civicpulse.llm import cover_tree, warc
from civicpulse.operators.components import components


@pytest.mark.parametrize("split", [1, 7, 100, 5_000])
def test_every_record_is_read_once_wherever_the_cuts_fall(split):
    # Stored blocks keep the magic inside the payload as it is, like a record within a record.
    inner = warc.warc_record(99, None, b"inner")
    noise = np.random.default_rng(1).bytes(3_000)
    bodies = [b"", inner * 3, b"\x1f\x8b\x08" * 50, noise, noise + inner + noise[::-1], b"x" * 40_000]
    data = b"".join(warc.warc_record(i, f"http://a/\r\nX: {i}", body) for i, body in enumerate(bodies))
    found = [warc.parsed_record(r) for at in range(0, len(data), split)
             for r in warc.records_between(pa.BufferReader(data), at, min(at + split, len(data)), len(data))]
    assert [(r["page_id"], r["payload"]) for r in found] == list(enumerate(bodies))
    assert gzip.GzipFile(fileobj=io.BytesIO(data)).read().count(b"WARC-Type: response") >= len(bodies)


def test_equal_payloads_are_stored_once(spark, workdir):
    rows = [(1, "u", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "é x", "other"), (6, "u", "x" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS payload", "1 AS sha")
    archives = warc.write_archives(pages, f"{workdir}/warc").checkpoint()
    found = {r["page_id"]: r for r in warc.read_archives(archives, 64).collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    for page, _, html in rows:
        body = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(body), warc.digest(body))
        assert found[page]["payload"] is None if found[page]["refers_to"] else bytes(found[page]["payload"]) == body
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{workdir}/none")).count() == 0


def test_ranges_are_read_by_many_tasks_and_a_common_page_is_spread(spark, workdir):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "CASE WHEN id % 2 = 0 THEN 'common' ELSE sha2(string(id), 512) END AS html")
    archives = warc.write_archives(pages, f"{workdir}/warc").checkpoint()
    found = warc.read_archives(archives, 4_000)
    assert found.rdd.getNumPartitions() > 10
    assert {r[0]: r[1] for r in found.select("page_id", "refers_to").collect()} == {i: None if i % 2 or i == 398 else 398 for i in range(400)}


def test_vector_groups_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "PART_ROWS", 40)
    random = np.random.default_rng(8)
    base = random.normal(size=(60, 8))
    vectors = [*base, *(base[:40] + random.normal(size=(40, 8)) * 0.15), *base[:5], *(base[:5] * 3), *(base[0] + random.normal(size=(60, 8)) * 0.1)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    rows += [(1_000 + i, v) for i, v in enumerate(odd)]
    found = {r[0]: (r[1], r[2]) for r in cover_tree.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "0 AS part"), cosine=0.95).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.array([group[row].min() for row in near])
    assert found == {**{i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(unit))},
                     **{1_000 + i: (0, 1_000 + i) for i in range(len(odd))}}


def test_trees_lose_no_pair(monkeypatch):
    monkeypatch.setattr(cover_tree, "_BLOCK", 16)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 6))
    x, y = (centres[random.integers(12, size=n)] + random.normal(size=(n, 6)) * random.choice([0.02, 0.3], size=(n, 1)) for n in (150, 90))
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    pairs = [p for a, b in cover_tree.tree_pairs(x, cover_tree.build_tree(x), y, cover_tree.build_tree(y), 0.95) for p in zip(a.tolist(), b.tolist())]
    assert sorted(pairs) == list(zip(*(i.tolist() for i in np.nonzero(x @ y.T >= 0.95))))


def test_parts_grow_with_the_vectors(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "PART_ROWS", 8)
    vectors = np.random.default_rng(4).normal(size=(1_600, 16)).tolist()
    equal = spark.createDataFrame([(i, 1, v) for i, v in enumerate(vectors)], "id long, copies long, vector array<double>")
    _, parts = cover_tree.deal_out(equal, 0.95)
    sizes = [r["count"] for r in parts.groupBy("part", "sub").count().collect()]
    assert sum(sizes) == 1_600 and len(sizes) <= 64  # each vector may be sent to all parts


def test_vectors_of_every_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "PART_ROWS", 20)
    random, rows, expected = np.random.default_rng(6), [], {}
    for length, count in ((64, 60), (128, 40), (3, 1)):
        base = random.normal(size=(count, length))
        for vector in base:
            at = len(rows)
            near = vector + random.normal(size=length) * 0.01
            rows += [(at + k, v.tolist()) for k, v in enumerate((vector, vector, near))]
            expected |= {at + k: (2, at) for k in range(3)}
    found = cover_tree.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cosine=0.95)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected


def test_components_of_a_chain_a_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(5, 4), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}
