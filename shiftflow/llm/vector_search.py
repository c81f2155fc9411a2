"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are dealt into bands of similar length. Each band is scaled into the unit ball and its
vectors are given one more component that puts them on the unit sphere; there the largest inner
product of a band is the smallest distance, however long the vectors of other bands are. All
bands share the hash tables, so one visit finds the candidates of all. Every table cuts a few
random Gaussian projections into cells. A query visits its own bucket of each table and then
the buckets next to it, in the order in which they are most likely to hold a neighbour. The
candidates of all tables are merged and ranked by their exact inner product.
"""

from __future__ import annotations

from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftflow.llm.text_hashes import constants, mix
from shiftflow.sources.tables import read_table

NEAREST = 20
# Wide cells and many probes find over nine tenths of the nearest vectors even where these are
# hardly nearer than the rest, as in vectors without any clusters.
TABLES = 16
PROJECTIONS = 10
CELL = 2.2
PROBES = 200
BLOCK_QUERIES = 2_048
# Vectors whose lengths differ by less than this factor are scaled alike.
BAND = 1.1


def probe_order(projections: int, probes: int) -> list[list[int]]:
    """The sets of cell borders to cross, best first.

    Borders are numbered by their distance from the query, nearest first; there are two per
    projection. A set is scored by the squared distances expected for its numbers. The two
    borders of one cell (numbers that add up to the last one) are never crossed together.
    """
    last = 2 * projections - 1
    def expected(j):
        m, k = projections, j + 1
        return k * (k + 1) / (4 * (m + 1) * (m + 2)) if k <= m else \
            1 - (2 * m + 1 - k) / (m + 1) + (2 * m + 1 - k) * (2 * m + 2 - k) / (4 * (m + 1) * (m + 2))
    costs = [expected(j) for j in range(last + 1)]
    order, heap = [[]], [(costs[0], [0])]
    while heap and len(order) < probes:
        cost, chosen = heappop(heap)
        if all(last - j not in chosen for j in chosen):
            order.append(chosen)
        top = chosen[-1]
        if top < last:
            heappush(heap, (cost - costs[top] + costs[top + 1], [*chosen[:-1], top + 1]))
            heappush(heap, (cost + costs[top + 1], [*chosen, top + 1]))
    return order


class HashTables:
    """Random projections cut into cells, for vectors of one length."""

    def __init__(self, width: int, largest: float, tables: int = TABLES,
                 projections: int = PROJECTIONS, cell: float = CELL, probes: int = PROBES):
        random = np.random.default_rng(7)
        self.shape, self.largest = (tables, projections), largest
        self.directions = random.standard_normal((width + 1, tables * projections)) / cell
        self.offsets = random.random(tables * projections)
        self.factors = constants(projections, 6)
        self.order = probe_order(projections, probes)

    def band_tops(self, norms: np.ndarray) -> np.ndarray:
        """The largest length in the band of each length; the first band starts at the largest of all."""
        return self.largest * BAND ** -np.floor(np.maximum(0, np.log(self.largest / norms) / np.log(BAND)))

    def project(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1)
        scales = norms if queries else self.band_tops(norms)
        scaled, rest = vectors / scales[:, None], np.sqrt(np.maximum(0, 1 - (norms / scales) ** 2))
        values = np.column_stack((scaled, rest)) @ self.directions + self.offsets
        return values.reshape(len(vectors), *self.shape)

    def _sums(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64).view(np.uint64) * self.factors).sum(axis=-1, dtype=np.uint64)

    def _buckets(self, sums: np.ndarray) -> np.ndarray:
        """One number per bucket, different in every table."""
        return mix(sums + np.arange(self.shape[0], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return self._buckets(self._sums(np.floor(self.project(vectors, queries=False))))

    def visited(self, queries: np.ndarray) -> np.ndarray:
        """Buckets that each query visits: (queries, probes, tables)."""
        values = self.project(queries, queries=True)
        cells = np.floor(values)
        own, inside = self._sums(cells), values - cells
        nearest = np.argsort(np.concatenate((inside, 1 - inside), axis=2), axis=2)
        # What the sum changes by when a border is crossed downwards or upwards.
        change = np.concatenate((np.uint64(0) - self.factors, self.factors))[nearest]
        return np.stack([self._buckets(own + change[:, :, chosen].sum(axis=2, dtype=np.uint64))
                         for chosen in self.order], axis=1)


def best(names: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller name."""
    if len(scores) > 4 * count:
        enough = np.partition(scores, -count)[-count]
        near = np.flatnonzero(scores >= enough)
        return near[np.lexsort((names[near], -scores[near]))[:count]]
    return np.lexsort((names, -scores))[:count]


def search_batch(index: HashTables, query_ids: np.ndarray, queries: np.ndarray, probes: tuple,
                 names: np.ndarray, vectors: np.ndarray, count: int) -> tuple[list, list, list]:
    """The nearest found of a batch of vectors for each query: query ids, vector ids, scores.

    A query that finds fewer than ``count`` candidates in the batch looks at all of it, so
    sparse regions and small tables still give whole results.
    """
    wanted, owners = probes
    buckets = index.buckets(vectors).reshape(-1)
    places = np.repeat(np.arange(len(vectors)), index.shape[0])
    first, last = np.searchsorted(wanted, buckets, "left"), np.searchsorted(wanted, buckets, "right")
    met = last > first
    hit = np.zeros((len(queries), len(vectors)), bool)
    for place, a, b in zip(places[met], first[met], last[met]):
        hit[owners[a:b], place] = True
    out = [], [], []
    for k, query in enumerate(queries):
        hit[k] &= names != query_ids[k]
        near = np.flatnonzero(hit[k])
        if len(near) < count:
            near = np.flatnonzero(names != query_ids[k])
        scores = (vectors[near] * query).sum(axis=1)
        top = best(names[near], scores, count)
        out[0].append(np.full(len(top), query_ids[k]))
        out[1].append(names[near][top])
        out[2].append(scores[top])
    return out


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", count: int = NEAREST) -> DataFrame:
    """Each query's nearest vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have an integer id and an array column of one common length. Vectors that are
    NULL, zero, or hold NULL or non-finite components take no part, nor does a query's own id.
    Ties go to the smaller id. Queries are sent to the executors in blocks of a fixed size; every
    vector is hashed and searched where it lies. Of equal vectors only the ``count`` + 1 smallest
    ids can be among the results, so a vector with very many copies is searched that often.
    """
    def usable(df):
        value = F.col(vector_col).cast("array<double>")
        finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.select(F.col(id_col).cast("long").alias("id"), value.alias("vector")).where(
            F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(value, lambda x: x != 0))

    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    vectors, queries = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, width, largest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    copies = Window.partitionBy("vector").orderBy("id")
    searched = vectors.withColumn("copy", F.row_number().over(copies)).where(f"copy <= {count + 1}")
    index = HashTables(width, largest)
    blocks = 1 + queries.count() // BLOCK_QUERIES

    def searcher(sent):
        def search(batches):
            query_ids, matrix = sent.value
            keys = index.visited(matrix).reshape(len(matrix), -1)
            order = np.argsort(keys, axis=None, kind="stable")
            probes = keys.reshape(-1)[order], order // keys.shape[1]
            for batch in batches:
                found = search_batch(index, query_ids, matrix, probes, batch.column(0).to_numpy(),
                                     _matrix(batch.column(1)), count)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found],
                                                 names=["query_id", "vec_id", "score"])
        return search

    parts = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            sent = spark.sparkContext.broadcast((rows["id"].to_numpy(), _matrix(rows["vector"])))
            parts.append(searched.select("id", "vector").mapInArrow(searcher(sent), schema))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
            .where(f"rank <= {count}").select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
