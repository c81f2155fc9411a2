"""Remove passages that occur earlier in the corpus, by a sparse suffix sort.

A byte is removed when a window of 100 bytes around it also starts earlier. Sorting every
suffix would move a hundred times the text, so runs of neighbouring windows are sorted as one:
all windows that share their smallest 20-byte string (their anchor). Equal text has equal
anchors, wherever it stands. In each of three levels

- rows are range-partitioned by sampled splitters on their leading bytes' fingerprint and
  sorted by it, then by the rest of their content, then by position;
- a row with an equal neighbour before it is repeated, with all its windows;
- a row whose leading bytes are shared, but not its whole content, is split for the next level:
  into runs of up to eight windows, then into single windows.

Neighbours on two sides of a partition boundary can only share leading bytes, never the whole
content, so rows at a boundary go on to the next level and meet there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.text_hashes import mix, prefix_sums, rolling_hashes, window_hashes
from shiftflow.session import stage
from shiftflow.sources.tables import read_table

WINDOW = 100
ANCHOR = 20
SLICE = 8

_COLUMNS = ("key", "left", "right", "id", "place")
_SCHEMA = "key long, left long, right long, id long, place long"
# ``place`` holds a row's first window, how many more it has, and the distance from the first
# to the row's leading bytes. In a finished row the latter two are all ones and ``left`` is the
# end of a repeated stretch.
_DONE = (1 << 16) - 1
Rows = tuple[np.ndarray, ...]


def _place(start: np.ndarray, more: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return start << 16 | more << 8 | distance


def _unpack(place: np.ndarray) -> Rows:
    return place >> 16, place >> 8 & 255, place & 255


def window_runs(codes: np.ndarray) -> Rows:
    """First window, last window and anchor of every run of windows with one anchor."""
    sums = prefix_sums(codes)
    span = WINDOW - ANCHOR + 1
    hashes = rolling_hashes(sums, ANCHOR)
    count = len(hashes) - span + 1
    ranked = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    ranked[:len(hashes)] = hashes & np.uint64(0xFFFFFFFF00000000)
    ranked[:len(hashes)] |= np.arange(len(hashes), dtype=np.uint64)
    table = ranked.reshape(-1, span)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchors = np.minimum(behind[:count], ahead[span - 1:span - 1 + count]).astype(np.uint32)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.concatenate((first[1:] - 1, [count - 1]))
    return first, last, anchors[first].astype(np.int64)


def suffix_rows(name: int, data: bytes) -> Rows:
    """One row per run of windows: key from the anchor's bytes, content from all bytes."""
    codes = np.frombuffer(data, np.uint8)
    first, last, anchors = window_runs(codes)
    sums = prefix_sums(codes)
    distance = anchors - first
    content = mix(window_hashes(sums, first, last + WINDOW) + distance.astype(np.uint64))
    return (window_hashes(sums, anchors, anchors + ANCHOR).view(np.int64), content.view(np.int64),
            np.zeros(len(first), np.int64), np.full(len(first), name, np.int64),
            _place(first, last - first, distance))


def _packed_bytes(codes: np.ndarray, starts: np.ndarray, step: int, counts: np.ndarray) -> np.ndarray:
    """Up to seven bytes from each start on, in direction ``step``, with their count on top."""
    packed = counts << 56
    for k in range(SLICE - 1):
        at = np.clip(starts + step * k, 0, len(codes) - 1)
        packed |= np.where(k < counts, codes[at].astype(np.int64) << (8 * k), 0)
    return packed


def slice_rows(name: int, data: bytes, places: np.ndarray) -> Rows:
    """Split runs into slices of up to eight windows, keyed by the 93 bytes these share."""
    codes = np.frombuffer(data, np.uint8)
    first, more, distance = _unpack(places)
    low, high = (distance - more) // SLICE, distance // SLICE
    parts = high - low + 1
    of = np.repeat(np.arange(len(places)), parts)
    number = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts) + low[of]
    core = first[of] + distance[of] - SLICE * number
    end = core + WINDOW - SLICE + 1
    start, last = np.maximum(first[of], core - SLICE + 1), np.minimum(first[of] + more[of], core)
    keys = window_hashes(prefix_sums(codes), core, end)
    return (keys.view(np.int64), _packed_bytes(codes, core - 1, -1, core - start),
            _packed_bytes(codes, end, 1, last + WINDOW - end), np.full(len(of), name, np.int64),
            _place(start, last - start, core - start))


def single_rows(rows: Rows) -> Rows:
    """Split slices into single windows, keyed by all their bytes."""
    key, left, right, names, places = rows
    start, more, distance = _unpack(places)
    of = np.repeat(np.arange(len(key)), more + 1)
    step = np.arange(len(of)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    before = distance[of] - step
    kept = lambda packed, count: (packed[of] & ((1 << 8 * count) - 1)).astype(np.uint64)
    content = mix(mix(kept(left, before)) + before.astype(np.uint64))
    content = mix(content + kept(right, SLICE - 1 - before))
    zeros = np.zeros(len(of), np.int64)
    return (mix(content ^ key[of].view(np.uint64)).view(np.int64), zeros, zeros, names[of],
            _place(start[of] + step, zeros, zeros))


def _same(rows: Rows, columns: int) -> np.ndarray:
    """Which rows agree with the row before in the first ``columns`` columns."""
    same = np.zeros(len(rows[0]), bool)
    if len(same):
        same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in rows[:columns]])
    return same


def _finish(rows: Rows, repeated: np.ndarray) -> Rows:
    """Turn repeated rows into stretches of removed bytes, joined where they touch."""
    names, places = rows[3][repeated], rows[4][repeated]
    order = np.lexsort((places, names))
    names, (start, more, _) = names[order], _unpack(places[order])
    end = start + more + WINDOW
    if not len(names):
        return tuple(c[:0] for c in rows)
    apart = np.ones(len(names), bool)
    apart[1:] = (names[1:] != names[:-1]) | (start[1:] > end[:-1])
    at = np.flatnonzero(apart)
    end = np.maximum.reduceat(end, at)
    keys = mix(names[at].view(np.uint64) ^ (start[at] << 20).view(np.uint64)).view(np.int64)
    return keys, end, np.zeros(len(at), np.int64), names[at], start[at] << 16 | _DONE


def _join(parts: list[Rows]) -> Rows:
    return tuple(np.concatenate([p[k] for p in parts]) for k in range(5)) if parts \
        else tuple(np.zeros(0, np.int64) for _ in _COLUMNS)


def _batch(rows: Rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names=list(_COLUMNS))


def _combined(rows: Rows) -> pa.RecordBatch:
    """Finish repetitions within one batch, so that hot content leaves a task once."""
    order = np.lexsort((rows[4], rows[3], rows[2], rows[1], rows[0]))
    rows = tuple(c[order] for c in rows)
    repeated = _same(rows, 3) & ~_same(rows, 5)
    return _batch(_join([tuple(c[~repeated] for c in rows), _finish(rows, repeated)]))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish repeated rows, pass on those that only share their key, and drop the others.

    Rows come sorted. The last different row waits for the next one to decide about it.
    """
    waiting, shared_before = None, True
    for batch in batches:
        rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        done = (rows[4] & _DONE) == _DONE
        finished = tuple(c[done] for c in rows)
        rows = tuple(c[~done] for c in rows)
        if waiting is not None:
            rows = _join([waiting, rows])
        if not len(rows[0]):
            yield _batch(finished)
            continue
        same = _same(rows, 3)
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        repeated = same & ((rows[3] != rows[3][first]) | (rows[4] != rows[4][first]))
        leading = np.flatnonzero(~same)
        distinct = tuple(c[leading] for c in rows)
        with_before = _same(distinct, 1)
        with_before[0] = shared_before
        shared = with_before.copy()
        shared[:-1] |= with_before[1:]
        waiting, shared_before = tuple(c[-1:] for c in distinct), bool(with_before[-1])
        passed = tuple(c[:-1][shared[:-1]] for c in distinct)
        yield _batch(_join([finished, _finish(rows, repeated), passed]))
    if waiting is not None:
        yield _batch(waiting)


def _sorted_level(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Sort one level; returns its repeated stretches and the rows left to split."""
    order = ("key", "left", "right")
    compared = stage(rows.repartitionByRange(*order).sortWithinPartitions(*_COLUMNS)
                     .mapInArrow(_compare_neighbours, _SCHEMA), label)
    done = F.col("place").bitwiseAND(F.lit(_DONE)) == _DONE
    stretches = compared.where(done).select("id", F.shiftright("place", 16).alias("start"),
                                            F.col("left").alias("end"))
    return stretches, compared.where(~done)


def _per_text(make: Callable[..., Rows]):
    """Rows of every text of a batch; further columns go to ``make`` as arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts, *others = batch.columns
            parts = [make(name.as_py(), text.as_py(), *(np.array(o[k].as_py()) for o in others))
                     for k, (name, text) in enumerate(zip(names, texts))]
            yield _combined(_join(parts))
    return run


def _split_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _combined(single_rows(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)))


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte stretches ``[start, end)`` of the texts that are covered by windows seen earlier.

    One text is earlier than another if its id is smaller. Stretches of one id may overlap.
    NULL texts, texts under 100 bytes and rows without an id have none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text")) \
        .where((F.octet_length("text") >= WINDOW) & F.col("id").isNotNull())
    found, open_runs = _sorted_level(texts.mapInArrow(_per_text(suffix_rows), _SCHEMA), "window-runs")
    places = open_runs.groupBy("id").agg(F.collect_set("place").alias("places"))
    more, open_slices = _sorted_level(
        texts.join(places, "id").select("id", "text", "places")
        .mapInArrow(_per_text(slice_rows), _SCHEMA), "window-slices")
    last, _ = _sorted_level(open_slices.mapInArrow(_split_slices, _SCHEMA), "windows")
    return found.unionByName(more).unionByName(last)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for data, stretches in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, at, parts, runs = data or b"", 0, [], 0
            for stretch in sorted((s["start"], s["end"]) for s in stretches or ()):
                if stretch[0] > at or not runs:
                    parts.append(data[at:stretch[0]])
                    runs += 1
                at = max(at, stretch[1])
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64())], names=["id", "kept", "n_removed", "n_spans"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """Per document: ``kept`` (the remaining bytes, joined), ``n_removed`` and ``n_spans``.

    ``n_spans`` counts the separate stretches that were removed. A cut may fall inside a
    character, so ``kept`` is binary. NULL and empty texts keep nothing. Rows that repeat an id
    with the same text get the same result; different texts need different ids.
    """
    cuts = (repeated_stretches(docs, id_col, text_col).groupBy("id")
            .agg(F.collect_list(F.struct("start", "end")).alias("stretches")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return (texts.join(cuts, "id", "left").select("id", "text", "stretches")
            .mapInArrow(_cut, "id long, kept binary, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    cut = without_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
