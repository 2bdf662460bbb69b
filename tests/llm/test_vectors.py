import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from latelens.llm import vectors
from latelens.llm.vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, list int"


def exact(rows, asks, k):
    used = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8]
    return {q: sorted((float(np.sqrt(((v - w) ** 2).sum())), i) for i, w in used if i != q)[:k]
            for q, v in used if asks(q)}


def found(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    out = {}
    for r in sorted(nearest_vectors(df, F.col("vec_id") % 5 == 0, **options).collect(), key=lambda r: r["rank"]):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
    return out


def clustered(seed, count):
    deal = np.random.default_rng(seed)
    centres = deal.normal(size=(9, 8)) * 2
    return [(i, (centres[i % 9] + deal.normal(size=8)).tolist()) for i in range(count)]


def test_recall_and_exact_scores(spark):
    rows = clustered(1, 1500)
    got, want = found(spark, rows, rows_per_list=50, probes=10, block=2), exact(rows, lambda i: i % 5 == 0, 10)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    scores = {(q, i): s for q, own in want.items() for s, i in own}
    assert all(abs(s - scores[q, i]) < 1e-12 for q, own in got.items() for s, i in own if (q, i) in scores)


def test_recall_without_clusters_where_most_lists_could_be_skipped(spark):
    v = np.random.default_rng(4).normal(size=(12_000, 64)).astype(np.float32)
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(v)), "embedding": list(v)}))
    got = nearest_vectors(df, F.col("vec_id") % 60 == 0, rows_per_list=100).collect()
    far = ((v[::60, None].astype(float) - v) ** 2).sum(axis=2)
    want = {(q * 60, i) for q, row in enumerate(far) for i in np.argsort(row)[1:11]}
    assert len(got) == len(want) and len({(r.query_id, r.vec_id) for r in got} & want) >= 0.9 * len(want)


def test_ties_repeated_vectors_and_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 40)
    monkeypatch.setattr(vectors, "TILE_QUERIES", 7)
    rows = [(i, [1.0] * 8) for i in range(200)] + [(i + 200, v) for i, v in clustered(2, 60)]
    assert found(spark, rows) == exact(rows, lambda i: i % 5 == 0, 10)


def test_odd_rows(spark):
    rows = [(0, [1.0] * 8), (5, [0.0] * 8), (10, None), (15, [1.0, None] * 4), (20, [float("nan")] * 8), (3, [2.0] * 8),
            (25, [float("inf")] * 8), (None, [1.0] * 8), (4, [1.0]), (30, []), (35, [2.0] * 8)]
    assert found(spark, rows) == exact(rows, lambda i: i % 5 == 0, 10)
    assert found(spark, []) == {} and found(spark, [(5, [1.0] * 8)]) == {}


def test_repeated_rows_ask_once_and_are_one_neighbour(spark):
    rows = clustered(3, 200)
    want = exact(rows, lambda i: i % 5 == 0, 10)
    assert found(spark, rows + rows[:120] + rows[:40]) == want


def test_lists_without_queries_are_left_out(spark):
    rows = [(i * 5 + 1, v) for i, v in clustered(6, 900)] + [(0, [9.0] * 8)]
    got = found(spark, rows, rows_per_list=20, probes=3, recall=0.1)
    assert list(got) == [0] and len(got[0]) == 10
    assert found(spark, rows[:-1]) == {}
