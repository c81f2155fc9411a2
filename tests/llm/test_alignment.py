"""Alignment of two tokenizers' tokens, against the libraries and all pairs of overlapping tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from shiftflow.llm.token_alignment import align_texts, link_statistics

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
PARTS = ["the", " and", " ", "  ", "\n", "\t", "\x1c", "\x85", "▁", "ﬁ", "12", " 345", "é", "漢",
         "\U0001f600", "!?", "<|endoftext|>", "<s>", "<0x41>", " unaligned", "ization", "x", "　", "\x00"]


@pytest.fixture(scope="module")
def libraries():
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def plain_groups(libraries, text):
    """Groups of (A ids, B ids) cut wherever tokens of both end."""
    from shiftflow.llm.pair_merging import byte_alphabet
    a, b = libraries
    byte_of = {char: byte for byte, char in enumerate(byte_alphabet())}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    tokens_a = [bytes(byte_of[char] for char in a.id_to_token(token)) for token in ids_a]
    ids_b = b.encode(text) if text else []
    tokens_b = [bytes([int(b.id_to_piece(token)[3:5], 16)]) if b.is_byte(token)
                else b.id_to_piece(token).replace("▁", " ").encode() for token in ids_b]
    if not text or b"".join(tokens_a) != b" " + text.encode() or b"".join(tokens_b) != b" " + text.encode():
        return []
    def ends(tokens):
        total = 0
        return [total := total + len(token) for token in tokens]
    ends_a, ends_b = ends(tokens_a), ends(tokens_b)
    groups, start = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        groups.append(([i for i, e in zip(ids_a, ends_a) if start < e <= end],
                       [i for i, e in zip(ids_b, ends_b) if start < e <= end]))
        start = end
    return groups


def made_up_texts():
    chosen = random.Random(11)
    texts = ["".join(chosen.choices(PARTS, k=chosen.randint(1, 12))) for _ in range(500)]
    return texts + [None, "", " ", "  a", "a ", "a  b", "same words", "same words", "ab" * 2_000 + " " * 500]


def test_statistics_equal_all_pairs(spark, libraries):
    texts = made_up_texts()
    groups = [plain_groups(libraries, text) for text in texts]
    assert sum(not found for found in groups) > 20  # some texts can't be aligned
    held = Counter()
    for found in groups:
        held.update({(a, b) for left, right in found for a in left for b in right})
    highest = defaultdict(int)
    for (a, _), number in held.items():
        highest[a] = max(highest[a], number)
    expected = []
    for k, found in enumerate(groups):
        links = [(a, b) for left, right in found for a in left for b in right]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected.append((k, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
                         sum(held[link] == highest[link[0]] for link in links), sum(held[link] for link in links),
                         hashlib.sha256(text.encode()).hexdigest() if text else ""))
    docs = spark.createDataFrame([(k, text, "x", 0) for k, text in enumerate(texts)],
                                 "doc_id long, text string, block string, pairs int").repartition(3)
    for block_bytes in (1 << 20, 200):  # one block for each task, and many
        found = link_statistics(docs, RANKS, PIECES, block_bytes=block_bytes)
        assert sorted(map(tuple, found.collect())) == expected


def test_groups_hold_the_ids(spark, libraries):
    texts = made_up_texts()[400:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in align_texts(docs, RANKS, PIECES).collect():
        assert [(g["a"], g["b"]) for g in row["groups"]] == plain_groups(libraries, texts[row["doc_id"]])


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id int, text string")
    rows = link_statistics(docs, RANKS, PIECES).collect()
    assert [tuple(row)[1:-1] for row in rows] == [(2, 2, 2, 2, 2, 6)] * 3
    assert link_statistics(docs.limit(0), RANKS, PIECES).count() == 0
