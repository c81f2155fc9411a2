"""Shards of near-equal size by a histogram sort.

Rows are ordered by a key that keeps equal texts together. The exact bytes below
candidate boundaries are counted across all partitions, the candidates are refined
around each wanted boundary until it is close enough, and the rows are then exchanged
once, straight to their place.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.session import stage
from shiftflow.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8
KEY_BITS = 63
TIE_BITS = 31  # the lower bits of a key part equal texts
STEP_BITS = 10
PIECE_BYTES = 4 << 30


def find_splitters(sized: DataFrame, wanted: list[float], allowed: float,
                   largest_whole: float = 0) -> list[tuple[int, int]]:
    """Keys that cut ``sized`` (columns ``_key``, ``size``) where ``wanted`` bytes lie below them.

    Returns each key with the exact bytes below it. Every round counts the bytes in up to 1,024
    equal ranges of each range that still holds an open boundary, so the driver sees at most that
    many sums per boundary. A boundary is settled when the bytes below it are within ``allowed``
    of the wanted ones, or when its range holds a single key. It never cuts a group of equal texts
    of up to ``largest_whole`` bytes, but moves to the nearer end of the group.
    """
    found: dict[int, tuple[int, int]] = {}
    ranges = dict.fromkeys(range(len(wanted)), (0, 0))  # boundary: number of its range, bytes below that
    shift = KEY_BITS
    while ranges:
        finer = max(TIE_BITS if shift > TIE_BITS else 0, shift - STEP_BITS)
        within = F.shiftright("_key", shift).isin(sorted({r for r, _ in ranges.values()}))
        sums = (sized.where(within).groupBy(F.shiftright("_key", finer).alias("range"))
                .agg(F.sum("size").alias("size")).collect())
        inside: dict[int, list] = {}
        for row in sorted(sums):
            inside.setdefault(row["range"] >> (shift - finer), []).append(row)
        still_open = {}
        for k, (number, below) in ranges.items():
            rows = inside.get(number, [])
            if not rows:
                found[k] = number << shift, below
                continue
            ends = [below + size for size in accumulate(row["size"] for row in rows)]
            at = min(bisect_left(ends, wanted[k]), len(rows) - 1)
            start, target = (ends[at - 1] if at else below), rows[at]["range"]
            before, after = abs(wanted[k] - start), abs(ends[at] - wanted[k])
            is_whole = finer == TIE_BITS and rows[at]["size"] <= largest_whole
            if min(before, after) <= allowed or is_whole or finer == 0:
                found[k] = (target << finer, start) if before <= after else ((target + 1) << finer, ends[at])
            else:
                still_open[k] = (target, start)
        ranges, shift = still_open, finer
    return [found[k] for k in range(len(wanted))]


def _shard_splitters(sized: DataFrame, shards: int, pieces: int, tolerance: float) -> list[int]:
    """Keys between the ``pieces`` of every shard, and between shards."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    borders = find_splitters(sized, [share * k for k in range(1, shards)], tolerance * share, share)
    if pieces == 1:
        return [key for key, _ in borders]
    edges = [(0, 0), *borders, ((1 << KEY_BITS) - 1, total)]
    spans = list(zip(edges, edges[1:]))
    wanted = [low + (high - low) * k / pieces for (_, low), (_, high) in spans for k in range(1, pieces)]
    inner = iter(find_splitters(sized, wanted, tolerance * share / pieces))
    splitters = []
    for (first, _), (last, _) in spans:
        splitters += [min(max(next(inner)[0], first), last) for _ in range(1, pieces)] + [last]
    return splitters[:-1]


def _splitters_up_to(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of splitters not above ``key``, by binary search."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _splitters_up_to(key, splitters[:middle], first)) \
        .otherwise(_splitters_up_to(key, splitters[middle + 1:], first + middle + 1))


def shard_by_size(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                  text_col: str = "text", carry: tuple[str, ...] = (), tolerance: float = 0.001,
                  piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    Returns the id, the columns named in ``carry``, ``size`` (UTF-8 bytes of the text plus 8;
    NULL text: 8), ``text_crc32`` (NULL text: that of an empty one), ``shard`` and ``slot``
    (position in the shard, gapless from 0). Equal texts share a shard; only a group of them that
    is larger than a shard is split between shards. So shards differ by no more than the group at
    their border. Rows of one id stay separate rows. A shard
    is written by as many tasks as it has pieces of ``piece_bytes``. The result is in shard
    order within each partition, so it can be written as it is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.struct(*carry).alias("_carried"),
                       (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    tie = F.xxhash64("_id").bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    rows = rows.withColumn("_key", F.shiftleft("text_crc32", TIE_BITS).bitwiseOR(tie))
    sized = stage(rows.select("_key", "size"), "shard-keys")

    total = sized.agg(F.sum("size")).first()[0] or 0
    pieces = 1 + int(total / shards / piece_bytes)
    splitters = _shard_splitters(sized, shards, pieces, tolerance)
    number = _splitters_up_to(F.col("_key"), splitters)
    counts = dict(sized.groupBy(number.alias("piece")).count().collect()) if pieces > 1 else {}
    before = [sum(counts.get(k, 0) for k in range(n - n % pieces, n))
              for n in range(shards * pieces)]

    placed = (rows.withColumn("_piece", number)
              .repartitionById(shards * pieces, F.col("_piece").cast("int"))
              .sortWithinPartitions("_piece", "_key", "_id")
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    start = F.element_at(F.array(*map(F.lit, before)), F.col("_piece") + 1) if pieces > 1 else F.lit(0)
    return placed.select(F.col("_id").alias(id_col), *(F.col(f"_carried.{c}") for c in carry),
                         "size", "text_crc32",
                         F.floor(F.col("_piece") / pieces).cast("int").alias("shard"),
                         (F.col("_row") + start).cast("long").alias("slot"))


def run_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot under the law of near-equal bytes."""
    placed = shard_by_size(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
