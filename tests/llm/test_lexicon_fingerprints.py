"""Fingerprints from words of a middling frequency."""

import random

from pyspark.sql import functions as F

from shiftflow.llm.lexicon_fingerprints import fingerprint_texts, likeness


def made_up_table(spark, changed):
    """400 texts of random words, ``everywhere`` in each, and the given ones."""
    chosen = random.Random(4)
    texts = [" ".join(["everywhere", *(f"word{chosen.randint(0, 3_000)}" for _ in range(60))]) for _ in range(400)]
    return texts, spark.createDataFrame(list(enumerate(texts + changed(texts))), "doc_id long, text string")


def test_only_words_of_the_band_count(spark):
    def changed(texts):
        first = texts[0]
        return [first, "  " + first.upper().replace(" ", "\n"), first.replace("everywhere", ""), first + " " + first,
                first + " word1", None, "", " \n"]
    texts, docs = made_up_table(spark, changed)
    found = {row["doc_id"]: row["fingerprint"] for row in fingerprint_texts(docs).collect()}
    assert len(found) == 408 and 30 < len(found[0]) < 128
    assert found[400] == found[401] == found[402] == found[403] == found[0] != found[404]
    assert found[405] == found[406] == found[407] == []
    assert len({tuple(found[k]) for k in range(400)}) == 400


def test_likeness_follows_the_shared_words(spark):
    def changed(texts):
        return [" ".join(a.split()[:46] + b.split()[46:]) for a, b in zip(texts, texts[1:])]
    _, docs = made_up_table(spark, changed)
    prints = fingerprint_texts(docs)
    other = prints.select((F.col("doc_id") - 400).alias("doc_id"), F.col("fingerprint").alias("other"))
    edited = prints.join(other, "doc_id").select(likeness(F.col("fingerprint"), F.col("other"))).collect()
    assert len(edited) == 399 and 0.4 < sum(row[0] for row in edited) / 399 < 0.7
    following = prints.select((F.col("doc_id") - 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    apart = prints.where("doc_id < 399").join(following, "doc_id").select(likeness(F.col("fingerprint"), F.col("other"))).collect()
    assert sum(row[0] for row in apart) / 399 < 0.05


def test_long_texts_and_odd_tables(spark):
    long = " ".join(f"w{k}" for k in range(100_000))
    docs = spark.createDataFrame([(1, long, 1), (1, long, 1), (None, long + " x", 2), (2, "a", 3)],
                                 "doc_id int, text string, words int")
    prints = fingerprint_texts(docs)
    found = [row["fingerprint"] for row in prints.where("doc_id = 1").collect()]
    assert found[0] == found[1] and 20 < len(found[0]) < 128
    assert fingerprint_texts(docs.limit(0)).count() == 0
