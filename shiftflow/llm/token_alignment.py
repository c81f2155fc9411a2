"""Alignment of the tokens into which two tokenizers cut the same texts.

Tokens are byte intervals. Sorted by their starts, they fall into groups wherever a token starts
at or after all earlier ends; within a group every token of one tokenizer is linked with every
token of the other. Both tokenizers cut before a blank that follows a visible character, so each
distinct word of a block of texts is aligned once and the texts are put together from their words.

Counting in how many texts two ids are linked takes two passes: the blocks send each of their id
pairs once, get the corpus-wide counts back, and add them up for their own texts. No task holds
more than one block and its words.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.byte_encoding import ByteCodec
from shiftflow.session import stage
from shiftflow.sources.tables import read_table

# A block takes about fifty times its text in memory.
BLOCK_BYTES = 3 << 20
BLOCK_STEP = 64
_BLANK = "▁"
_WORD_START = re.compile(r"(?<=\S) ")


def interval_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of the group of overlapping intervals that each interval belongs to."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    return groups


def _tally(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in ascending order, and how often each occurs."""
    keys, times = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, times


def _places(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + counts, counts)


def _run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact sums of consecutive runs of ``values``."""
    totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(lengths)
    return totals[ends] - totals[ends - lengths]


class TokenizerPair:
    """A byte-level tokenizer (A) and one of pieces (B), both with a blank before the text."""

    def __init__(self, ranks_file: bytes, pieces_file: bytes):
        self.codec = ByteCodec(ranks_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces_file)
        self.bytes_a = [b""] * len(self.codec.decimal)
        for token, rank in self.codec.ranks.items():
            self.bytes_a[rank] = token
        size = self.pieces.get_piece_size()
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k)
                        else piece.replace(_BLANK, " ").encode()
                        for k, piece in enumerate(map(self.pieces.id_to_piece, range(size)))]
        self.lengths_a, self.lengths_b = (np.array([len(token) for token in tokens], np.int64)
                                          for tokens in (self.bytes_a, self.bytes_b))
        self.blank = self.pieces.piece_to_id(_BLANK)
        # Each id as it is written before the next id, side, group and word.
        self.written = [f"{k}{sign}" for k in range(max(size, len(self.bytes_a))) for sign in ",|;\n"]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each word with a blank before it; none where the tokens' bytes are not the word's."""
        all_a = [self.codec.encode(" " + word) for word in words]
        all_b = [ids or [self.blank] for ids in self.pieces.encode(words, num_threads=1)] if words else []
        for k, word in enumerate(words):
            data = b" " + word.encode()
            if b"".join(map(self.bytes_a.__getitem__, all_a[k])) != data \
                    or b"".join(map(self.bytes_b.__getitem__, all_b[k])) != data:
                all_a[k], all_b[k] = [], []
        return all_a, all_b


@lru_cache(maxsize=2)
def tokenizer_pair(ranks_file: bytes, pieces_file: bytes) -> TokenizerPair:
    return TokenizerPair(ranks_file, pieces_file)


class AlignedWords:
    """The groups and links of a list of words. Per word: ``exact`` (whether it could be aligned),
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_pairs`` and its ``text``: groups as
    ``a1,a2|b1``, joined by ``;``. All words' distinct id pairs lie in ``pairs``, their numbers of
    links in ``times``, one word after the other; a pair is ``a * size_b + b``."""

    def __init__(self, pair: TokenizerPair, words: list[str]):
        all_a, all_b = pair.encode(words)
        self.n_a, self.n_b = (np.array([len(ids) for ids in side], np.int64) for side in (all_a, all_b))
        self.exact = self.n_a > 0
        ids_a, ids_b = (np.fromiter((token for ids in side for token in ids), np.int64) for side in (all_a, all_b))
        sizes = pair.lengths_a[ids_a], pair.lengths_b[ids_b]
        ends = np.concatenate([np.cumsum(size) for size in sizes])
        groups = interval_groups(ends - np.concatenate(sizes), ends)
        groups_a, groups_b = groups[:len(ids_a)], groups[len(ids_a):]
        total = int(groups[-1]) + 1 if len(groups) else 0

        word_of_group = np.zeros(total, np.int64)
        word_of_group[groups_a] = np.repeat(np.arange(len(words)), self.n_a)
        self.n_groups = np.bincount(word_of_group, minlength=len(words))
        links = np.bincount(groups_a, minlength=total) * np.bincount(groups_b, minlength=total)
        self.n_links = _run_sums(links, self.n_groups)

        # Ids are counted before they are paired, so a long group costs its distinct ids only.
        size_a, size_b = len(pair.bytes_a), len(pair.bytes_b)
        own_a, distinct_a, times_a = _tally(groups_a, ids_a, size_a)
        own_b, distinct_b, times_b = _tally(groups_b, ids_b, size_b)
        first = np.searchsorted(own_b, own_a, "left")
        partners = np.searchsorted(own_b, own_a, "right") - first
        right = _places(first, partners)
        codes = np.repeat(distinct_a, partners) * size_b + distinct_b[right]
        owners = word_of_group[np.repeat(own_a, partners)]
        order = np.lexsort((codes, owners))
        codes, owners = codes[order], owners[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
        starts = np.flatnonzero(new)
        times = (np.repeat(times_a, partners) * times_b[right])[order]
        self.pairs = codes[starts]
        self.times = np.add.reduceat(times, starts) if len(starts) else times
        self.n_pairs = np.bincount(owners[starts], minlength=len(words))
        self.text = self._texts(pair, groups, np.concatenate((ids_a, ids_b)), len(ids_a), word_of_group)

    def _texts(self, pair, groups, ids, count_a, word_of_group) -> list[str]:
        side = np.arange(len(ids)) >= count_a
        order = np.lexsort((side, groups))
        groups, side = groups[order], side[order]
        ending = np.zeros(len(ids), np.int64)
        ending[:-1] = np.where(groups[1:] != groups[:-1], 2, side[1:] != side[:-1])
        words = word_of_group[groups]
        ending[:-1][words[1:] != words[:-1]] = 3
        parts = "".join(map(pair.written.__getitem__, (4 * ids[order] + ending).tolist()))
        aligned = iter(parts[:-1].split("\n"))
        return [next(aligned) if exact else "" for exact in self.exact.tolist()]


class Block:
    """A block of texts: its distinct words, aligned, and each text's words (``codes``, one text
    after the other; ``n_words`` of each). A text with a word that can't be aligned has none."""

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        numbers: dict[str, int] = {}
        codes = [[numbers.setdefault(word, len(numbers)) for word in _WORD_START.split(text)] if text else []
                 for text in texts]
        self.words = AlignedWords(pair, list(numbers))
        self.codes = np.fromiter((code for own in codes for code in own), np.int64)
        lengths = np.array([len(own) for own in codes], np.int64)
        exact = _run_sums(~self.words.exact[self.codes], lengths) == 0
        self.codes = self.codes[np.repeat(exact, lengths)]
        self.n_words = np.where(exact, lengths, 0)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sums over each text's words."""
        return _run_sums(per_word[self.codes], self.n_words)

    def alignments(self):
        """Each text's groups in order."""
        texts, end = self.words.text, 0
        for start, size in zip(np.cumsum(self.n_words) - self.n_words, self.n_words):
            yield ";".join(map(texts.__getitem__, self.codes[start:start + size].tolist()))


def _blocks(batches, pair: TokenizerPair, block_bytes: int):
    """Arrow batches of ``id`` and ``text``, cut into blocks of about ``block_bytes`` of text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for start in range(0, len(batch), BLOCK_STEP):
            part = batch.slice(start, BLOCK_STEP)
            ids.append(part.column(0))
            texts += part.column(1).to_pylist()
            size += part.column(1).nbytes
            if size >= block_bytes:
                yield pa.concat_arrays(ids), Block(pair, texts)
                ids, texts, size = [], [], 0
    if texts:
        yield pa.concat_arrays(ids), Block(pair, texts)


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    edges = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(values.astype(kind.to_pandas_dtype())))


def _send(docs: DataFrame, *paths: str):
    files = []
    for path in paths:
        with open(path, "rb") as file:
            files.append(file.read())
    return docs.sparkSession.sparkContext.broadcast(tuple(files))


def _id_and_text(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows, rows.schema["id"].dataType.simpleString()


def align_texts(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id",
                text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: id and ``groups``, an array of (``a``, ``b``): token ids that cover the same bytes.

    ``ranks_path`` names a byte-level rank file (A), ``pieces_path`` a sentencepiece model (B).
    Strings of special tokens are ordinary text. NULL and empty texts have no groups, and neither
    have texts that one of the tokenizers doesn't give back byte for byte. Repeated rows stay.
    """
    files = _send(docs, ranks_path, pieces_path)

    def align(batches):
        for ids, block in _blocks(batches, tokenizer_pair(*files.value), block_bytes):
            yield pa.RecordBatch.from_arrays([ids, pa.array(block.alignments(), pa.large_string())],
                                             names=["id", "aligned"])

    rows, kind = _id_and_text(docs, id_col, text_col)
    spark_side = rows.mapInArrow(align, f"id {kind}, aligned string")
    numbers = lambda text: F.split(text, ",").cast("array<int>")
    groups = F.transform(F.split("aligned", ";"), lambda group: F.struct(
        numbers(F.split_part(group, F.lit("|"), F.lit(1))).alias("a"),
        numbers(F.split_part(group, F.lit("|"), F.lit(2))).alias("b")))
    return spark_side.select(F.col("id").alias(id_col),
                             F.when(F.col("aligned") != "", groups).otherwise(F.array()).alias("groups"))


def _block_rows(ids: pa.Array, block: Block, number: int) -> pa.RecordBatch:
    """A block's texts, one row each, and as last row its words and distinct id pairs."""
    words, n = block.words, len(ids)
    text_of = np.repeat(np.arange(n), block.n_words)
    keys, times = np.unique(text_of * max(1, len(words.exact)) + block.codes, return_counts=True)
    owner, code = np.divmod(keys, max(1, len(words.exact)))
    pairs, place = np.unique(words.pairs, return_inverse=True)
    first = np.cumsum(words.n_pairs) - words.n_pairs
    held = np.repeat(owner, words.n_pairs[code]) * max(1, len(pairs)) \
        + place[_places(first[code], words.n_pairs[code])]
    texts_with = np.bincount(np.unique(held) % max(1, len(pairs)), minlength=len(pairs))
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in block.alignments()]

    def column(values, kind=pa.int64()):
        return pa.concat_arrays([pa.array(values, kind), pa.nulls(1, kind)])

    def lists(per_text, lengths, last, kind=pa.int32()):
        return _lists(np.concatenate((per_text, last)), np.append(lengths, len(last)), kind)

    none = np.zeros(0, np.int64)
    distinct = np.bincount(owner, minlength=n)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, number)), pa.array([False] * n + [True]),
        pa.concat_arrays([ids, pa.nulls(1, ids.type)]),
        *(column(block.total(value)) for value in (words.n_a, words.n_b, words.n_groups, words.n_links)),
        column(digests, pa.string()),
        lists(code, distinct, words.n_pairs), lists(times, distinct, none),
        lists(none, np.zeros(n, np.int64), place), lists(none, np.zeros(n, np.int64), words.times, pa.int64()),
        lists(none, np.zeros(n, np.int64), pairs, pa.int64()), lists(none, np.zeros(n, np.int64), texts_with),
    ], names=["block", "is_dictionary", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
              "words", "times", "word_pairs", "word_times", "pairs", "texts"])


def _add_counts(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Give a block's texts the sums of their links' counts."""
    flags = rows["is_dictionary"].to_numpy()
    dictionary = rows.take(np.flatnonzero(flags))
    texts = rows.take(np.flatnonzero(~flags)).combine_chunks()

    def flat(table, name):
        return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    found, best = np.zeros((2, counts.num_rows), np.int64)
    places = counts["place"].to_numpy()
    found[places], best[places] = counts["count"].to_numpy(), counts["is_best"].to_numpy()
    n_pairs, pairs, times = (flat(dictionary, name) for name in ("words", "word_pairs", "word_times"))
    lengths = np.diff(texts["words"].combine_chunks().offsets.to_numpy()) if texts.num_rows else np.zeros(0, np.int64)
    words, repeats = flat(texts, "words"), flat(texts, "times").astype(np.int64)
    sums = [_run_sums(_run_sums(value[pairs] * times, n_pairs)[words] * repeats, lengths) for value in (best, found)]
    kept = texts.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])) \
        .append_column("groups_sha256", texts["groups_sha256"])


def link_statistics(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id",
                    text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How well each document's alignment agrees with the rest of the table.

    The count of two ids is the number of documents that hold them linked. Per document: id,
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (linked occurrences), ``n_best`` (links
    whose count is the highest of their A id, ties included), ``count_sum`` (counts added over the
    links) and ``groups_sha256`` (SHA-256 of the groups as ``a1,a2|b1;a3|b2``). Documents without
    groups (see :func:`align_texts`) have zeros and an empty digest. Repeated rows count each.
    """
    files = _send(docs, ranks_path, pieces_path)

    def align(batches):
        first = TaskContext.get().partitionId() << 32
        for number, (ids, block) in zip(count(first), _blocks(batches, tokenizer_pair(*files.value), block_bytes)):
            yield _block_rows(ids, block, number)

    rows, kind = _id_and_text(docs, id_col, text_col)
    blocks = stage(rows.mapInArrow(align, (
        f"block long, is_dictionary boolean, id {kind}, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, words array<int>, times array<int>, word_pairs array<int>, "
        "word_times array<long>, pairs array<long>, texts array<int>")), "aligned-blocks")

    size_b = len(tokenizer_pair(*files.value).bytes_b)
    listed = (blocks.where("is_dictionary").select("block", F.posexplode(F.arrays_zip("pairs", "texts")))
              .select("block", F.col("pos").alias("place"), "col.pairs", "col.texts"))
    totals = listed.groupBy("pairs").agg(F.sum("texts").alias("count"))
    a = F.floor(F.col("pairs") / F.lit(size_b)).alias("a")
    # One row per id of A's vocabulary, whatever the size of the corpus.
    highest = totals.groupBy(a).agg(F.max("count").alias("highest"))
    judged = (totals.withColumn("a", a).join(F.broadcast(highest), "a")
              .select("pairs", "count", (F.col("count") == F.col("highest")).alias("is_best")))
    counts = listed.join(judged, "pairs").select(F.col("block").alias("to_block"), "place", "count", "is_best")
    return (blocks.groupBy("block").cogroup(counts.groupBy("to_block")).applyInArrow(_add_counts, (
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string")).withColumnRenamed("id", id_col))


def run_link_statistics(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over every document.

    The vocabulary files lie in ``tokenizers``, or else in the folder that ``TOKENIZER_DIR`` names.
    """
    base = tokenizers or os.environ["TOKENIZER_DIR"]
    return link_statistics(read_table(spark, folder, "documents"), os.path.join(base, "byte_bpe_50k.tiktoken"),
                           os.path.join(base, "piece_bpe_32k.model"))
