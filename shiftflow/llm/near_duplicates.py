"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles. Each permutation gives two signature
values, the smallest and the largest hash, so a signature needs half the hash evaluations.
Documents that agree on a band of values may be similar, and are compared exactly, on their full
sets, in two passes:

- every document meets its hub, the document that comes first in most of its bands, and others of
  that hub. This joins a group of copies at a cost that grows with its size, not with its square;
- bands that still hold documents of several components are open. The documents of open bands
  meet each other, except those of the largest component, which need no more links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.components import connected_components
from shiftflow.llm.text_hashes import constants, mix, shingle_set
from shiftflow.session import stage
from shiftflow.sources.tables import read_table

SIMILAR_PERCENT = 75
# Two documents of similarity 0.75 agree on none of 40 bands of 5 values once in 50,000 times;
# two of similarity 0.3 agree on one in a tenth of all cases.
PERMUTATIONS = 100
BAND_VALUES = 5
# Documents compared at once in a task: at most so many, with about so many shingles.
BLOCK_DOCS = 1_500
BLOCK_SHINGLES = 1_500_000

_FACTORS = constants(PERMUTATIONS, 3).astype(np.uint32)[:, None] | np.uint32(1)
_OFFSETS = constants(PERMUTATIONS, 4).astype(np.uint32)[:, None]
_BAND_FACTORS = constants(BAND_VALUES, 5)


def bands(shingles: np.ndarray) -> np.ndarray:
    """One value per band; documents with equal values at one place may be similar."""
    values = shingles.astype(np.uint32)
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(values), 4096):
        hashed = _FACTORS * values[start:start + 4096]
        hashed += _OFFSETS
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    signature = np.stack((low, high), axis=1).reshape(-1, BAND_VALUES).astype(np.uint64)
    places = np.arange(len(signature), dtype=np.uint64)
    return mix((signature * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + places)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks, found = [], [], []
        for data in batch.column(1).cast(pa.binary()).to_pylist():
            shingles = shingle_set(data or b"")
            sizes.append(len(shingles))
            if len(shingles):
                summed = mix(shingles)
                marks.append(np.array([shingles.sum(), summed.sum()], np.uint64).tobytes())
                found.append(bands(shingles).view(np.int64))
            else:
                marks.append(None)
                found.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
             pa.array(found, pa.list_(pa.int64()))], names=["id", "n_shingles", "mark", "bands"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share (exact)."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    fresh = np.concatenate(([True], values[1:] != values[:-1]))
    numbers = np.cumsum(fresh) - 1
    several = np.bincount(numbers)[numbers] > 1
    columns = np.unique(numbers[several], return_inverse=True)[1]
    owners = owners[several]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    ends = np.searchsorted(columns, np.arange(0, (columns[-1] + 1 if len(columns) else 0), 4096))
    for start, end in zip(ends, [*ends[1:], len(columns)]):
        present = np.zeros((len(sets), 4096), np.float32)
        present[owners[start:end], columns[start:end] - columns[start]] = 1
        counts += present @ present.T
    return counts


def similar_links(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that join all similar documents of a block: each to the first of its component."""
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = shared_counts(sets).astype(np.float64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    first = np.full(len(sets), -1)
    for start in range(len(sets)):
        if first[start] < 0:
            ahead = np.zeros(len(sets), bool)
            ahead[start] = True
            while ahead.any():
                first[ahead] = start
                ahead = linked[ahead].any(axis=0) & (first < 0)
    return [(ids[k], ids[f]) for k, f in enumerate(first) if f != k]


def _linker(percent: int, id_type: pa.DataType):
    def flush(ids, texts):
        return similar_links(ids, [shingle_set(text) for text in texts], percent) \
            if len(ids) > 1 else []

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; one block is held at a time."""
        key, ids, texts = None, [], []
        for batch in batches:
            links = []
            for block, name, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if block != key:
                    links += flush(ids, texts)
                    key, ids, texts = block, [], []
                ids.append(name)
                texts.append(text)
            yield _pairs(links, id_type)
        yield _pairs(flush(ids, texts), id_type)
    return link


def _pairs(links: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in links], id_type) for k in (0, 1)],
                                      names=["node", "root"])


def _blocks(docs: Column, shingles: Column) -> Column:
    """Number of blocks for so many documents with so many shingles."""
    return F.greatest(F.ceil(docs / BLOCK_DOCS), F.ceil(shingles / BLOCK_SHINGLES))


def _with_hubs(ties: DataFrame, sizes: DataFrame) -> DataFrame:
    """Blocks of documents with one hub, which is in each of them: ``node``, ``block``."""
    near = ties.where("id != first").groupBy("id").agg(F.mode("first", True).alias("hub"))
    near = stage(near.join(sizes, "id"), "hubs")
    hubs = near.groupBy("hub").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("own")
    return (near.join(hubs, "hub").select(F.col("id").alias("node"), "hub", own.alias("own"))
            .unionByName(hubs.select(F.col("hub").alias("node"), "hub", everywhere))
            .select("node", F.xxhash64("hub", "own").alias("block")))


def _across_components(ties: DataFrame, linked: DataFrame, sizes: DataFrame) -> DataFrame:
    """Blocks in which documents tied by open bands meet: ``node``, ``block``.

    All documents tied by any chain of open bands can meet at once, or those of each band apart.
    Both ways miss no pair. Of every chain the way that sends fewer texts is taken: at once for
    groups of copies, which share most bands, apart for long chains of half-similar documents.
    """
    ties = ties.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "band", "first", F.coalesce("root", "id").alias("component"))
    bands_open = ties.groupBy("band").agg(
        (F.min("component") != F.max("component")).alias("open")).where("open")
    ties = stage(ties.join(bands_open, "band"), "open-ties")
    tied = connected_components(ties.select("id", "first").distinct()).withColumnRenamed("node", "id")
    # Of the bands that hold the same documents, one is enough.
    apart = (ties.groupBy("band", "first").agg(F.bit_xor(F.xxhash64("id")).alias("ids"), F.count("*").alias("docs"))
             .groupBy("first", "ids", "docs").agg(F.min("band").alias("band")).select("band"))
    documents = (ties.select("id", "component").distinct().join(tied, "id", "left").join(sizes, "id")
                 .select("id", "component", "n_shingles", F.coalesce("root", "id").alias("tied")))
    documents = stage(documents, "tied")
    members = stage(documents.withColumn("band", F.lit(None).cast("long")).unionByName(
        ties.join(apart, "band").select("id", "band").join(documents, "id")), "members")

    parts = members.groupBy("tied", "band", "component").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    groups = parts.groupBy("tied", "band").agg(F.max(F.struct("docs", "shingles", "component")).alias("main"),
                                               F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"))
    groups = stage(groups.select(
        "tied", "band", "docs", "main", _blocks(F.col("main.docs"), F.col("main.shingles")).alias("low"),
        _blocks(F.col("docs") - F.col("main.docs"), F.col("shingles") - F.col("main.shingles")).alias("rest")), "groups")
    # Each document of the largest component goes to every block of the others, these to all blocks but their own.
    sent = F.col("main.docs") * F.col("rest") + (F.col("docs") - F.col("main.docs")) * (F.col("low") + F.col("rest") - 1)
    ways = groups.groupBy("tied").agg((F.sum(F.when(F.col("band").isNull(), sent))
                                       <= F.sum(F.when(F.col("band").isNotNull(), sent))).alias("at_once"))
    groups = (groups.join(ways, "tied").where(F.col("at_once") == F.col("band").isNull())
              .select(F.col("tied").alias("_tied"), F.col("band").alias("_band"), F.col("main.component").alias("main"),
                      "low", "rest"))
    # The largest component fills the blocks below ``low``, the others those from there on.
    in_main, spread, last = F.col("component") == F.col("main"), F.xxhash64("id"), F.col("low") + F.col("rest") - 1
    own = F.when(in_main, F.pmod(spread, "low")).otherwise(F.col("low") + F.pmod(spread, "rest"))
    others = F.sequence(F.when(in_main, F.col("low")).otherwise(0), last)
    pairs = F.transform(F.array_remove(others, F.col("own")),
                        lambda other: F.struct(F.least("own", other).alias("a"), F.greatest("own", other).alias("b")))
    is_member = (F.col("tied") == F.col("_tied")) & F.col("band").eqNullSafe(F.col("_band"))
    return (members.join(groups, is_member).withColumn("own", own)
            .select(F.col("id").alias("node"), "tied", "band", F.explode(pairs).alias("pair"))
            .select("node", F.xxhash64("tied", "band", "pair").alias("block")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when they share at least ``percent`` of their joint shingles;
    ``component_id`` is the smallest id reachable over links, and the document of that id is
    kept. NULL texts and texts without words have no shingles and no links. Rows that repeat
    an id are rows of their own, in the group of their text. Ids must be comparable.

    Documents with equal sets are represented by one of them. Comparisons are cut into blocks of
    bounded size, and a block returns at most one link per document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage(rows.mapInArrow(
        _signatures, "id long, n_shingles long, mark binary, bands array<long>"), "signatures")

    sets = stage(signed.where("mark is not null").groupBy("mark").agg(
        F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"),
        F.first("n_shingles").alias("n_shingles")), "shingle-sets")
    sizes = sets.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    ties = stage(banded.join(shared.drop("n"), "band"), "ties")

    def links(placed: DataFrame) -> DataFrame:
        # The tied documents grow with the table, so they are never broadcast, at any size.
        texts = (rows.join(placed.hint("merge"), rows["id"] == placed["node"])
                 .select("block", "id", F.col("text").cast("binary").alias("text")))
        return (texts.repartition("block").sortWithinPartitions("block")
                .mapInArrow(_linker(percent, pa.int64()), "node long, root long"))

    linked = connected_components(links(_with_hubs(ties, sizes)))
    linked = connected_components(linked.unionByName(links(_across_components(ties, linked, sizes))))

    groups = (sets.select("mark", "id").join(linked, F.col("id") == F.col("node"), "left")
              .select("mark", F.coalesce("root", "id").alias("component_id")))
    return (signed.join(groups, "mark", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
