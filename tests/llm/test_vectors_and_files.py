"""Vector search, vector near-duplicates, archives and token files on small made-up tables."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.graphs import components
from marketlens.llm.neighbours import Forest, nearest_neighbours
from marketlens.llm.token_files import count_tokens, write_token_files
from marketlens.llm.vector_duplicates import vector_near_duplicates
from marketlens.llm.warc import read_archives, read_record, write_archives

VECTORS = "vec_id long, embedding array<double>, label int"
UNUSABLE = [None, [], [0.0] * 8, [1.0, None, *[0.0] * 6], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7], [1.0, 2.0]]


def _vectors(n, seed=0):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((n // 8, 8))
    return centres[draw.integers(0, len(centres), n)] + draw.standard_normal((n, 8)) * 0.1


def _table(spark, points):
    rows = [(i, p.tolist(), None if i % 50 == 49 else i % 2) for i, p in enumerate(points)]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(UNUSABLE)]
    return spark.createDataFrame(rows, VECTORS).repartition(4)


def test_neighbours_reach_the_recall(spark):
    points = _vectors(3000)
    points[7] = points[300] = points[100]
    rows = _table(spark, points)
    found = nearest_neighbours(rows, rows.filter("vec_id % 100 = 0"), block_rows=50).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, group in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        nearest = np.lexsort((np.arange(len(points)), distance))[:10]
        hits += len(set(nearest) & set(group.vec_id))
        assert list(group["rank"]) == list(range(1, 11)) and query not in set(group.vec_id)
        assert np.allclose(group.score, distance[group.vec_id], rtol=0, atol=1e-12)
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300
    assert list(found[found.query_id == 100].vec_id[:2]) == [7, 300]


def test_clustered_vectors_are_searched_narrowly():
    points = _vectors(4000)
    scattered = np.random.default_rng(1).standard_normal((4000, 64))
    shares = [Forest(p, trees=4, depth=8).share_for(0.95, p, count=5) for p in (points, scattered)]
    assert shares[0] < 0.1 and shares[0] < shares[1] / 4


def test_few_and_no_vectors_have_neighbours(spark):
    rows = _table(spark, _vectors(16)[:3])
    found = nearest_neighbours(rows, rows.filter("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in found) == [1, 2]
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_vector_near_duplicates_equal_brute_force(spark, block_rows):
    points = _vectors(600, seed=4)
    points[200:260] = points[200] * np.linspace(1, 2, 60)[:, None]
    rows = _table(spark, points)
    found = vector_near_duplicates(rows, within="label", min_cosine=0.99, block_rows=block_rows).toPandas().set_index("vec_id").sort_index()
    unit, labels = points / np.linalg.norm(points, axis=1, keepdims=True), np.arange(600) % 2
    linked = (unit @ unit.T >= 0.99) & (labels[:, None] == labels[None])
    linked[np.arange(600) % 50 == 49] = linked[:, np.arange(600) % 50 == 49] = False
    np.fill_diagonal(linked, False)
    least = np.arange(600)
    for _ in range(600):
        least = np.where(linked, least[None], 10**9).min(1).clip(max=least)
    assert len(found) == 600 + len(UNUSABLE)
    assert (found.n_links[:600] == linked.sum(1)).all() and (found.component_id[:600] == least).all()
    assert (found.n_links[600:] == 0).all() and found.kept[600:].all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)} | {201: 200}


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>é\r\n\r\n</p>" * 20_000
    html = [None, "", "short", "short", "x" * 100, "x" * 100, long, long, "y" * 99, "y" * 99] + [f"<b>{i}</b>" * 300 for i in range(200)]
    urls = [None, "http://a.example/ \r\nX: y", "http://ü.example"]
    pages = spark.createDataFrame([(i, urls[i % 3], h) for i, h in enumerate(html)] + [(None, None, "x" * 100)], "page_id long, url string, html string")
    index = write_archives(pages.repartition(3), scratch)
    records = {r.record_id: r for r in read_archives(index).collect()}
    assert len(records) == len(html) + 1 and records[""].record_type == "response"
    for i, text in enumerate(html):
        data, record = (text or "").encode(), records[str(i)]
        first = html.index(text) if len(data) >= 100 else i
        assert (record.record_type, record.refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert record.payload == (data if first == i else None)
    for place in index.filter(F.col("record_id").isin("6", "7", "150")).collect():
        assert read_record(place.asDict())["record_id"] == place.record_id


@pytest.mark.parametrize("block_tokens", [1, 3, 1 << 22])
def test_token_counts_across_blocks(spark, scratch, block_tokens):
    counts = [0, 5, 1, 0, 0, 12, 3, 7]
    docs = spark.createDataFrame([(i, "x" * n if n or i else None) for i, n in enumerate(counts)], "doc_id long, text string").repartition(2)
    encode = lambda texts: [np.arange(len(text.as_py() or ""), dtype=np.int32).tobytes() for text in texts]
    placed = write_token_files(docs, scratch, encode, separator=99)
    found = placed.join(count_tokens(placed, separator=99, block_tokens=block_tokens), ["file", "number"])
    assert {r.doc_id: r.n_tokens for r in found.collect()} == dict(enumerate(counts))
