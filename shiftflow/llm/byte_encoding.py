"""Byte-level BPE encoding and decoding of whole texts with tiktoken."""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.pair_merging import SPLIT_PATTERN, merge_pairs, pair_key
from shiftflow.sources.tables import read_table

# Longer texts are encoded in parts, and a part without any safe cut piece by piece,
# since tiktoken's splitter fails on very long runs and its merging slows down on them.
PART_CHARS = 50_000
LONG_PIECE_CHARS = 500


class ByteCodec:
    """Encodes text to the ids of a rank file, and ids back to the exact bytes."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN,
                                          mergeable_ranks=self.ranks, special_tokens={})
        self.pieces = regex.compile(SPLIT_PATTERN)
        # No piece of the split pattern crosses a change from a visible character to white space.
        self.cut = regex.compile(r"(?<=\S)(?=\s)")
        self.decimal = [str(rank) for rank in range(max(self.ranks.values()) + 1)]

    def encode(self, text: str) -> list[int]:
        if len(text) <= PART_CHARS:
            return self.encoding.encode_ordinary(text)
        ids, start = [], 0
        while start < len(text):
            found = self.cut.search(text, start + PART_CHARS)
            end = found.start() if found else len(text)
            part = text[start:end]
            ids += self.encode_pieces(part) if len(part) > 2 * PART_CHARS \
                else self.encoding.encode_ordinary(part)
            start = end
        return ids

    def encode_pieces(self, text: str) -> list[int]:
        """The same ids for text with very long runs of letters, digits, signs or blanks."""
        ids = []
        for found in self.pieces.finditer(text):
            piece = found.group()
            ids += self.merge(piece.encode()) if len(piece) > LONG_PIECE_CHARS \
                else self.encoding.encode_ordinary(piece)
        return ids

    def merge(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        symbols = [self.ranks[piece[k:k + 1]] for k in range(len(piece))]
        merge_pairs(symbols, self.pairs, range(len(self.decimal)))
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def pairs(self) -> dict[int, int]:
        """The rank of every pair of tokens that joins to a token."""
        ranks = self.ranks
        return {pair_key(ranks[token[:k]], ranks[token[k:]]): rank
                for token, rank in ranks.items() for k in range(1, len(token))
                if token[:k] in ranks and token[k:] in ranks}

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


@lru_cache(maxsize=2)
def byte_codec(ranks_file: bytes) -> ByteCodec:
    return ByteCodec(ranks_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: id, token ids of the whole text (NULL and empty texts: none), and ``exact``,
    whether the ids decode to the text's bytes again.

    Strings of special tokens are ordinary text. ``ranks_path`` names a local rank file.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def encode(batches):
        codec = byte_codec(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids = [codec.encode(text) for text in texts]
                exact = [codec.decode(own) == text.encode() for own, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())],
                    names=["id", "ids", "exact"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"id {kind}, ids array<int>, exact boolean")
            .withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """Per document: id and the bytes that its token ids stand for (NULL: none)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def decode(batches):
        codec = byte_codec(ranks.value)
        for batch in batches:
            data = [codec.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())],
                                             names=["id", "data"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, data binary").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document: number of token ids, SHA-256 of the ids (decimal, comma-joined) and of
    the bytes decoded from them. Encodes and decodes in one pass, so no ids leave a task."""
    ranks = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def digest(batches):
        codec = byte_codec(ranks.value)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids = codec.encode(text or "")
                listed = ",".join(map(codec.decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(),
                             hashlib.sha256(codec.decode(ids)).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, "
                                    "decoded_sha256 string")
            .withColumnRenamed("id", id_col))


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def run_encoding_digests(spark: SparkSession, folder: str,
                         ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give the digests of both."""
    return encoding_digests(read_table(spark, folder, "documents"),
                            ranks_path or default_ranks_path())
