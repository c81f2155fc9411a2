"""Token counts and byte encoding against the tokenizer libraries."""

import os
import random

import pytest

from shiftflow.llm.byte_encoding import ByteCodec, decode_ids, default_ranks_path, encode_texts, encoding_digests
from shiftflow.llm.pair_merging import TokenCounter, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["the", " and", "'ll", "'", "s", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "12", "½",
         "é", "漢", "\U0001f600", "!?", "<|endoftext|>", "<|end", "x"]


def random_texts(count: int) -> list[str]:
    chosen = random.Random(3)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 20))) for _ in range(count)]


@pytest.fixture(scope="module")
def codec():
    with open(default_ranks_path(), "rb") as file:
        return ByteCodec(file.read())


def test_counts_equal_the_library():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    for text in random_texts(3_000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_count_rows(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, "a b", 7), (3, "a b", 7), (None, "é", 7)],
                                 "doc_id long, text string, n_tokens int")
    rows = sorted(map(tuple, token_counts(docs, VOCABULARY).collect()), key=str)
    assert rows == [(1, 0, 0), (2, 0, 0), (3, 3, 2), (3, 3, 2), (None, 2, 1)]
    assert token_counts(docs.limit(0), VOCABULARY).count() == 0


def test_encoding_in_parts_equals_the_whole(codec, monkeypatch):
    texts = random_texts(3_000)
    whole = [codec.encoding.encode_ordinary(text) for text in texts]
    monkeypatch.setattr("shiftflow.llm.byte_encoding.PART_CHARS", 3)
    monkeypatch.setattr("shiftflow.llm.byte_encoding.LONG_PIECE_CHARS", 1)
    for text, ids in zip(texts, whole):
        assert codec.encode(text) == ids, repr(text)
        assert codec.decode(ids) == text.encode()


def test_very_long_runs_come_back(codec):
    for text in ("a" * 150_000, " " * 150_000 + "x", "^" * 150_000, "ab 1\n" * 30_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_encoded_rows_decode_to_their_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "naïve <|endoftext|>\n")], "doc_id long, text string")
    encoded = encode_texts(docs, default_ranks_path())
    decoded = {row["doc_id"]: bytes(row["data"]) for row in decode_ids(encoded, default_ranks_path()).collect()}
    assert decoded == {1: b"", 2: b"", 3: "naïve <|endoftext|>\n".encode()}
    assert all(row["exact"] for row in encoded.collect())
    assert encoding_digests(docs.limit(0), default_ranks_path()).count() == 0
