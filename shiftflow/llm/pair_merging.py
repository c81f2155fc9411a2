"""Token counts by byte-pair merging, without producing token ids.

Each piece of text is a linked list of symbols. A heap holds the rank of every
mergeable adjacent pair; the lowest rank is merged first, and a piece has as many
tokens as it had bytes, less the merges.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.sources.tables import read_table

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CONTEXT_TOKENS = 1024
CACHED_WORDS = 1 << 20

_SHIFT = 40
_PLACE = (1 << _SHIFT) - 1
# No piece of the split pattern crosses the start of white space, so a text can be counted
# word by word, each with the blank before it.
_SPACED_BLANK = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<!\s) ")


def pair_key(left: int, right: int) -> int:
    return left << 24 | right


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> int:
    """Merge ``symbols`` in place, lowest rank first and leftmost among equals.

    ``ranks`` gives a pair's rank by :func:`pair_key`, ``merged`` the symbol a rank
    makes. Absorbed symbols become -1. Returns the number of merges.
    """
    size = len(symbols)
    following = list(range(1, size + 1))
    previous = list(range(-1, size - 1))
    heap = []
    for place in range(size - 1):
        rank = ranks.get(symbols[place] << 24 | symbols[place + 1])
        if rank is not None:
            heap.append(rank << _SHIFT | place)
    heapify(heap)
    merges = 0
    while heap:
        top = heappop(heap)
        place, rank = top & _PLACE, top >> _SHIFT
        right = following[place]
        if right >= size or symbols[place] < 0 \
                or ranks.get(symbols[place] << 24 | symbols[right]) != rank:
            continue
        symbol = symbols[place] = merged[rank]
        symbols[right] = -1
        merges += 1
        after = following[place] = following[right]
        if after < size:
            previous[after] = place
            rank = ranks.get(symbol << 24 | symbols[after])
            if rank is not None:
                heappush(heap, rank << _SHIFT | place)
        before = previous[place]
        if before >= 0:
            rank = ranks.get(symbols[before] << 24 | symbol)
            if rank is not None:
                heappush(heap, rank << _SHIFT | before)
    return merges


def byte_alphabet() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in plain else chr(next(others)) for byte in range(256)]


class TokenCounter(dict):
    """Counts the tokens of texts; remembers the counts of a bounded number of words."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the text of a byte-level BPE ``tokenizer.json``."""
        super().__init__()
        rules = json.loads(vocabulary)
        ids = rules["model"]["vocab"]
        pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair)
                 for pair in rules["model"]["merges"]]
        self.symbols = [ids[char] for char in byte_alphabet()]
        self.ranks = {pair_key(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.pieces = regex.compile(SPLIT_PATTERN)
        added = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    def __missing__(self, word: str) -> int:
        """Tokens of a blank followed by ``word``."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self.merge(" " + word)
        if len(word) < 100:
            self[word] = count
        return count

    def merge(self, text: str) -> int:
        total = 0
        for piece in self.pieces.findall(text):
            symbols = [self.symbols[byte] for byte in piece.encode()]
            total += len(symbols) - merge_pairs(symbols, self.ranks, self.merged)
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string in it counts as that one token."""
        parts = self.added.split(text) if self.added else [text]
        total = len(parts) - 1
        for part in parts:
            words = _WORD_START.split(part) if _SPACED_BLANK.search(part) else part.split(" ")
            total += self.merge(words[0]) + sum(map(self.__getitem__, words[1:]))
        return total


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    """One counter per worker process, so that its word counts outlive a task."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: id, UTF-8 bytes and tokens of the whole text.

    NULL and empty texts have no bytes and no tokens; repeated rows give repeated rows,
    and other columns are ignored. ``vocabulary_path`` names a local file of fixed size,
    which is read here and sent to every executor.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        counter = token_counter(vocabulary.value)
        for batch in batches:
            counts = [counter.count(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))


def run_token_counts(spark: SparkSession, folder: str,
                     vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of every document, and whether they exceed the model's context.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (token_counts(read_table(spark, folder, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
