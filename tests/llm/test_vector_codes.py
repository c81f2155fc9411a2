"""Vector codes against plain comparison with every entry."""

import math
from collections import Counter

import numpy as np

from shiftflow.llm.vector_codes import PartCodebook, compress_vectors


def plain_codes(vectors, parts):
    """Codebooks, codes and errors by comparing every part with every entry."""
    width = len(vectors[0]) // parts
    cut = [[v[k * width:(k + 1) * width] for k in range(parts)] for v in vectors]
    books = [[v[k] for v in cut[:64]] for k in range(parts)]

    def assign():
        found = []
        for v in cut:
            distances = [[sum((x - y) ** 2 for x, y in zip(v[k], e)) for e in books[k]] for k in range(parts)]
            found.append([(min(d), d.index(min(d))) for d in distances])
        return found

    for _ in range(2):
        found = assign()
        for k in range(parts):
            for e in range(len(books[k])):
                mine = [v[k] for v, own in zip(cut, found) if own[k][1] == e]
                if mine:
                    books[k][e] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    return books, [[c for _, c in own] for own in found], [sum(d for d, _ in own) for own in found]


def test_codes_equal_plain_comparison(spark):
    chosen = np.random.default_rng(5)
    vectors = np.round(chosen.standard_normal((300, 12)), 1)  # few distinct values, so distances tie
    vectors[40:60] = vectors[40]
    vectors[250:] = vectors[250]
    labels = [None if k % 7 == 0 else k % 3 for k in range(300)]
    odd = [(-1, None, 1), (-2, [0.5] * 11 + [None], 1), (-3, [float("inf")] * 12, 1), (-4, [float("nan")] * 12, None),
           (900, [1.0] * 8, 1), (901, [], 1)]
    table = spark.createDataFrame([(k, v.tolist(), n) for k, (v, n) in enumerate(zip(vectors, labels))] + odd,
                                  "vec_id long, embedding array<double>, label int").repartition(5)
    coded, codebooks = compress_vectors(table, parts=4)
    books, codes, errors = plain_codes([[math.floor(x * 256) for x in v] for v in vectors.tolist()], 4)
    assert codebooks.tolist() == books
    per_label = Counter()
    for label, error in zip(labels, errors):
        per_label[label] += error
    found = {row["vec_id"]: row for row in coded.collect()}
    assert sorted(found) == list(range(300))
    for k, row in found.items():
        assert (row["label"], row["codes"], row["error"], row["label_error"]) \
            == (labels[k], codes[k], errors[k], per_label[labels[k]])


def test_far_entries_are_not_compared():
    entries = np.arange(64, dtype=np.int64)[:, None] * np.array([[1_000, -500]])
    book = PartCodebook(entries)
    masks = book.candidates(entries[7:9] + 3, np.array([10, 10]))
    assert masks.tolist() == [1 << 7, 1 << 8]


def test_small_tables(spark):
    table = spark.createDataFrame([(5, [0.1] * 16, 1), (5, [0.1] * 16, 1)], "vec_id long, embedding array<float>, label int")
    coded, codebooks = compress_vectors(table)
    assert codebooks.shape == (16, 2, 1)
    assert [tuple(row) for row in coded.collect()] == [(5, 1, [0] * 16, 0, 0)] * 2
    assert compress_vectors(table.limit(0))[0].count() == 0
