"""Short codes for vectors: every part of a vector is named by its nearest entry in a codebook.

Components are integers, so codebooks and codes are the same on every run and cluster. The nearest
entry is found with bitmasks: per dimension the entries' coordinates are sorted, and for each place
in that order a 64-bit mask holds the entries before it. The distance to some entry gives a radius;
in every dimension the entries within it are two masks' difference, and the ANDed differences are
the only entries whose exact distance is computed.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BATCH_VECTORS = 4_096


class PartCodebook:
    """Finds the nearest of up to 64 integer entries (rows of ``entries``) of one part."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.orders = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.orders, axis=0)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        bits = np.uint64(1) << self.orders.astype(np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.before[1:])

    def distances(self, parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return ((parts - self.entries[entries]) ** 2).sum(axis=1)

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that are within ``radius`` in every dimension."""
        masks = np.full(len(parts), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            masks &= self.before[high, d] ^ self.before[low, d]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (ties to the lower number) and its squared distance."""
        # The entry next to the part in the first dimension gives the initial radius.
        near = np.searchsorted(self.sorted[:, 0], parts[:, 0]).clip(max=len(self.entries) - 1)
        first = self.distances(parts, self.orders[near, 0])
        masks = self.candidates(parts, np.ceil(np.sqrt(first.astype(np.float64))).astype(np.int64) + 1)
        best, found = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks & (np.uint64(1) << np.uint64(entry)))
            distances = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            closer = distances < best[rows]
            best[rows[closer]], found[rows[closer]] = distances[closer], entry
        return found, best


@lru_cache(maxsize=2)
def _codebooks(data: bytes, shape: tuple[int, int, int]) -> list[PartCodebook]:
    return [PartCodebook(entries) for entries in np.frombuffer(data, np.int64).reshape(shape)]


def encode_parts(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (vector, part) and squared distances of integer vectors under (part, entry, place) codebooks."""
    parts, _, width = codebooks.shape
    found = [book.nearest(vectors[:, k * width:(k + 1) * width])
             for k, book in enumerate(_codebooks(codebooks.tobytes(), codebooks.shape))]
    return np.stack([codes for codes, _ in found], 1), np.stack([errors for _, errors in found], 1)


def integer_vectors(vectors: DataFrame, vector_col: str, scale: int = SCALE) -> DataFrame:
    """Replace ``vector_col`` by floor(scale * component); rows that are NULL or hold NULL or
    non-finite components go."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.where(F.coalesce(finite, F.lit(False)))
            .withColumn(vector_col, F.transform(value, lambda x: F.floor(x * scale))))


def _matrices(column: pa.Array, width: int):
    for start in range(0, len(column), BATCH_VECTORS):
        yield column.slice(start, BATCH_VECTORS).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) for integer vectors of one length.

    They start as the parts of the vectors with the ``entries`` smallest ids (64 at most). In every
    round each entry becomes the floor of the mean of the parts nearest to it. All vectors count;
    a task sends one sum for each entry.
    """
    spark = vectors.sparkSession
    first = vectors.select(id_col, vector_col).orderBy(id_col, vector_col).limit(entries).toArrow()
    listed = first[vector_col].to_pylist()
    start = np.array(listed, np.int64).reshape(len(listed), parts, len(listed[0]) // parts if listed else 0)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    width = codebooks.shape[2]

    def add_up(sent):
        def add(batches):
            books = sent.value
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for matrix in _matrices(batch.column(0), parts * width):
                    codes, _ = encode_parts(matrix, books)
                    for k in range(parts):
                        np.add.at(sums[k], codes[:, k], matrix[:, k * width:(k + 1) * width])
                        counts[k] += np.bincount(codes[:, k], minlength=books.shape[1])
            place = np.arange(counts.size)
            total = np.column_stack((counts.reshape(-1), sums.reshape(counts.size, -1)))
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                             names=["place", "totals"])
        return add

    for _ in range(rounds if len(first) else 0):
        totals = vectors.select(vector_col).mapInArrow(add_up(spark.sparkContext.broadcast(codebooks)),
                                                       "place long, totals array<long>")
        added = totals.groupBy("place").agg(*(F.sum(F.get("totals", F.lit(k))).alias(f"t{k}") for k in range(width + 1)))
        flat = codebooks.reshape(-1, width).copy()
        for place, used, *sums in added.collect():  # one row for each entry of each part
            if used:
                flat[place] = np.array(sums) // used
        codebooks = flat.reshape(codebooks.shape)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id",
                   vector_col: str = "embedding", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per integer vector: id, the columns named in ``carry``, ``codes`` (one entry number for each
    part) and ``error`` (squared distances from the entries, added up)."""
    sent = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches):
        for batch in batches:
            size = sent.value.shape[0] * sent.value.shape[2]
            for k, matrix in enumerate(_matrices(batch.column(batch.num_columns - 1), size)):
                codes, errors = encode_parts(matrix, sent.value)
                others = batch.slice(k * BATCH_VECTORS, BATCH_VECTORS).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(errors.sum(axis=1))],
                    names=[*names, "codes", "error"])

    rows = vectors.select(F.col(id_col).alias("_0"), *(F.col(c).alias(f"_{k}") for k, c in enumerate(carry, 1)),
                          F.col(vector_col).alias("_vector"))
    names = rows.columns[:-1]
    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in names)
    return rows.mapInArrow(encode, f"{kinds}, codes array<int>, error long").toDF(id_col, *carry, "codes", "error")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = PARTS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors and encode them: (id, label, ``codes``, ``error``, ``label_error``)
    and the codebooks.

    ``label_error`` adds up the errors of all vectors with the same label (NULLs together). Vectors
    that are NULL or hold NULL or non-finite components are left out, and so are those whose length
    is not that of the vector with the smallest id. That length must be a multiple of ``parts``;
    components may be as large as a million. Repeated rows count and stay.
    """
    whole = integer_vectors(vectors, vector_col)
    first = whole.orderBy(id_col, vector_col).select(F.size(vector_col)).first()
    whole = whole.where(F.size(vector_col) == (first[0] if first else 0))
    codebooks = fit_codebooks(whole, id_col, vector_col, parts)
    coded = encode_vectors(whole, codebooks, id_col, vector_col, (label_col,))
    totals = coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col(label_col).eqNullSafe(F.col("_label"))).drop("_label"), codebooks


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code in two hex digits for each part, with the digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    listed = ",".join(map(str, codebooks.reshape(-1).tolist()))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error",
                        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
