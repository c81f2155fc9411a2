"""Find benchmark items inside documents, however long the document is.

Items are partitioned by size. Each keeps a MinHash sketch: the shingles that come first
in hash order, so many that a document which holds the wanted share of the item's shingles
must hold one of the sketch. A document is looked up in the sketches of every size class
that fits it, and each hit is verified by exact containment of the item's shingles. An item
of fewer than five words is one shingle of its own length, and is looked up among the
document's runs of as many words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shiftflow.llm.text_hashes import SHINGLE_WORDS, word_hashes, word_windows
from shiftflow.session import stage
from shiftflow.sources.tables import read_table

CONTAINED_PERCENT = 75
BLOCK_SHINGLES = 2_000_000


class SizeClass:
    """Items whose shingle counts lie between two powers of two, with their sketches."""

    def __init__(self, items: list[tuple[int, np.ndarray]], percent: int):
        self.items = items
        sizes = [len(shingles) for _, shingles in items]
        self.least = -(-min(sizes) * percent // 100)
        may_lack = max(sizes) * (100 - percent) // 100
        sketches = [shingles[:may_lack + 1] for _, shingles in items]
        owners = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        values = np.concatenate(sketches)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Items of which the document (sorted shingles) holds a part of the sketch."""
        if len(shingles) < self.least:
            return np.zeros(0, int)
        if len(shingles) < len(self.values):
            first = np.searchsorted(self.values, shingles, "left")
            last = np.searchsorted(self.values, shingles, "right")
            hits = [np.arange(a, b) for a, b in zip(first, last) if a < b]
            return np.unique(self.owners[np.concatenate(hits)]) if hits else np.zeros(0, int)
        return np.unique(self.owners[is_among(self.values, shingles)])


def is_among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``ordered`` (not empty)."""
    places = np.searchsorted(ordered, values)
    places[places == len(ordered)] = 0
    return ordered[places] == values


def size_classes(items: list[tuple[int, bytes, int]], percent: int) -> dict[int, list[SizeClass]]:
    """The classes of the items (id, shingles, words in a shingle) by the length of their shingles."""
    classes: dict[tuple[int, int], list] = {}
    for position, (_, data, width) in enumerate(items):
        shingles = np.frombuffer(data, np.uint64)
        classes.setdefault((width, len(shingles).bit_length()), []).append((position, shingles))
    by_width: dict[int, list[SizeClass]] = {}
    for (width, _), members in sorted(classes.items()):
        by_width.setdefault(width, []).append(SizeClass(members, percent))
    return by_width


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``percent`` of the shingles.

    Returns the document id, the item id, ``n_shared`` and ``n_item`` (shingles of the item
    found in the document, and all of them) and ``containment`` (their ratio). Texts that are
    NULL or have no words are in no pair; an item of fewer than five words is one shingle, found
    wherever a document has the same words in a row. Repeated rows give repeated pairs. Items are searched in
    blocks of about two million shingles, so any number of them fits the executors.
    """
    spark = docs.sparkSession

    def shingles_of(batches):
        for batch in batches:
            words = [word_hashes(data or b"") for data in batch.column(1).cast(pa.binary()).to_pylist()]
            widths = [min(SHINGLE_WORDS, len(w)) for w in words]
            sets = [word_windows(w, width) for w, width in zip(words, widths)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(widths, pa.int32())],
                names=["item", "shingles", "n", "width"])

    source = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    item_kind = source.schema["item"].dataType.simpleString()
    indexed = stage(source.mapInArrow(shingles_of, f"item {item_kind}, shingles binary, n long, width int")
                    .where("n > 0"), "item-shingles")
    blocks = 1 + (indexed.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item {item_kind}, n_shared long, n_item long"
    item_type = to_arrow_type(source.schema["item"].dataType)
    found = None
    for block in range(blocks):
        members = indexed.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(
            [(row["item"], bytes(row["shingles"]), row["width"]) for row in members.collect()])
        part = rows.mapInArrow(_searcher(sent, percent, item_type), schema)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "n_shared",
                        "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))


def _searcher(sent, percent: int, item_type: pa.DataType):
    """The search of one block of items through batches of documents."""
    def search(batches):
        items = sent.value
        classes = size_classes(items, percent)
        for batch in batches:
            places, names, shared, sizes = [], [], [], []
            for place, data in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words = word_hashes(data or b"")
                for width, members in classes.items():
                    shingles = word_windows(words, width)
                    for size_class in members if len(shingles) else ():
                        for candidate in size_class.candidates(shingles):
                            position, wanted = size_class.items[candidate]
                            count = int(is_among(wanted, shingles).sum())
                            if 100 * count >= percent * len(wanted):
                                places.append(place)
                                names.append(items[position][0])
                                shared.append(count)
                                sizes.append(len(wanted))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places, pa.int64())), pa.array(names, item_type),
                 pa.array(shared, pa.int64()), pa.array(sizes, pa.int64())],
                names=["id", "item", "n_shared", "n_item"])
    return search


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item found in it."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
