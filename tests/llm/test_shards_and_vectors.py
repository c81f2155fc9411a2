"""Balanced shards and nearest neighbours."""

import random
import zlib

import numpy as np

from shiftflow.llm.balanced_shards import shard_by_size
from shiftflow.llm.vector_search import nearest_neighbours


def test_shards_are_near_equal_and_gapless(spark):
    chosen = random.Random(6)
    texts = ["hot text " * 30] * 900 + [f"{k} " + "x" * chosen.randint(0, 395) for k in range(1_500)] + [None, "", "é"]
    docs = spark.createDataFrame([(k, text, "s") for k, text in enumerate(texts)], "doc_id long, text string, shard string")
    for piece_bytes in (1 << 30, 5_000):  # one task for each shard, and several
        rows = shard_by_size(docs, 7, piece_bytes=piece_bytes).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
        totals = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(7)]
        assert max(totals) - min(totals) <= 2 * 408
        for k in range(7):
            slots = sorted(r["slot"] for r in rows if r["shard"] == k)
            assert slots == list(range(len(slots)))
        for r in rows:
            data = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))


def test_only_groups_larger_than_a_shard_are_split(spark):
    chosen = random.Random(2)
    texts = [f"copy {k} " * 9 for k in range(150) for _ in range(chosen.randint(2, 40))] + ["hot " * 20] * 2_500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for piece_bytes in (1 << 30, 4_000):
        places = {}
        for r in shard_by_size(docs, 12, piece_bytes=piece_bytes).collect():
            places.setdefault(texts[r["doc_id"]], []).append(r["shard"])
        assert len(set(places.pop("hot " * 20))) > 1
        assert all(len(set(shards)) == 1 for shards in places.values())


def test_shards_of_small_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert shard_by_size(docs, 24).count() == 3
    assert shard_by_size(docs.limit(0), 24).count() == 0


def test_neighbours_are_exact_in_score_and_nearly_complete(spark):
    vectors = np.random.default_rng(8).standard_normal((1_200, 24)).astype(np.float32)
    vectors[100:180] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5_000, None), (5_020, [0.0] * 24), (5_040, [float("nan")] * 24), (5_060, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1_200, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(1_200), -scores)) if k != query][:20]
        near.sort()
        assert [rank for rank, _, _ in near] == list(range(1, 21))
        assert all(abs(scores[k] - score) < 1e-12 for _, k, score in near)
        hits += len({k for _, k, _ in near} & set(order))
    assert hits >= 0.9 * 20 * len(found)


def test_neighbours_among_vectors_of_unequal_length(spark):
    chosen = np.random.default_rng(3)
    unit = chosen.standard_normal((10_000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    one_long = np.where(np.arange(10_000) == 5_001, 10.0, 1.0)
    for lengths in (one_long, np.exp(chosen.standard_normal(10_000))):
        vectors = unit * lengths[:, None]
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)],
                                      "vec_id long, embedding array<double>").coalesce(1)
        found = nearest_neighbours(table, table.where("vec_id % 200 = 0")).collect()
        hits = 0
        for query in range(0, 10_000, 200):
            scores = vectors @ vectors[query]
            scores[query] = -np.inf
            hits += len({r["vec_id"] for r in found if r["query_id"] == query} & {*np.argsort(-scores)[:20].tolist()})
        assert hits >= 0.9 * 20 * 50


def test_neighbours_of_small_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 5.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
