"""Language of a text by its nearest centroid.

A text is a vector of byte n-gram weights (TF-IDF, normalised). Every language has several
centroids, found by clustering its training texts, so that a language with different kinds of
text is not averaged away. The nearest centroid by cosine names the language; a text that is
farther from it than nearly all training texts are is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.labelled_samples import held_out, sample_per_label
from shiftflow.sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 2_048
CENTROIDS = 4
# A model is fitted on about so many texts of each language.
SAMPLE_TEXTS = 500

_LETTER = regex.compile(r"\p{L}")
_BLANKED = bytes(code if code >= 128 or chr(code).isalpha() else 32 for code in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """How often the text's one-, two- and three-byte strings fall on each dimension."""
    words = b" ".join(text.lower().encode().translate(_BLANKED).split())
    codes = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    counts, grams = np.zeros(DIMENSIONS, np.int64), np.zeros(len(codes), np.uint32)
    for size in range(3):
        grams = grams[:len(codes) - size] * np.uint32(257) + codes[size:] + np.uint32(1)
        hashed = (grams * np.uint32(2_654_435_761)) >> np.uint32(21)
        counts += np.bincount(hashed, minlength=DIMENSIONS)
    return counts


class LanguageCentroids:
    """Fitted on n-gram counts and their languages; classifies n-gram counts."""

    def __init__(self, counts: np.ndarray, languages: list[str]):
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        vectors, labels = self.vectors(counts), np.array(languages)
        self.languages, centroids = [], []
        for language in sorted(set(languages)):
            own = self.cluster(vectors[labels == language])
            centroids.append(own)
            self.languages += [language] * len(own)
        self.centroids = np.concatenate(centroids)
        distances = 1 - (vectors @ self.centroids.T).max(axis=1)
        self.farthest = float(np.quantile(distances, 0.999)) * 1.1

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    @staticmethod
    def cluster(vectors: np.ndarray) -> np.ndarray:
        """Spherical k-means, started from vectors that are far from each other."""
        centres = vectors[:1]
        while len(centres) < min(CENTROIDS, len(vectors)):
            centres = np.concatenate((centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]))
        for _ in range(10):
            nearest = (vectors @ centres.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                             for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        return centres

    def classify(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and whether the text is too far from every centroid."""
        likeness = self.vectors(counts) @ self.centroids.T
        score = np.clip(likeness.max(axis=1), 0, 1)
        return [self.languages[k] for k in likeness.argmax(axis=1)], score, 1 - score > self.farthest


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageCentroids | None:
    """Learn from a sample of the rows that have a text and a language, outside the held-out fold.

    Gives None when there are none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang")).where(~held_out("id") & F.col("text").isNotNull())

    def count(batches):
        for batch in batches:
            data = [ngram_counts(text).astype(np.uint32).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(data, pa.binary())],
                                             names=["lang", "counts"])

    sample = sample_per_label(rows, "lang", "id", sample_texts).mapInArrow(
        count, "lang string, counts binary").collect()
    if not sample:
        return None
    counts = np.stack([np.frombuffer(row["counts"], np.uint32) for row in sample]).astype(np.float64)
    return LanguageCentroids(counts, [row["lang"] for row in sample])


def classify_languages(docs: DataFrame, model: LanguageCentroids | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text without
    a model. ``rejected`` marks texts unlike all training texts; ``lang_pred`` then still names
    the nearest language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches):
        model = sent.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            size = len(texts)
            languages, scores, rejected = [UNKNOWN] * size, np.zeros(size), np.ones(size, bool)
            known = [k for k, text in enumerate(texts) if model and text and _LETTER.search(text)]
            for start in range(0, len(known), 500):
                part = known[start:start + 500]
                found = model.classify(np.stack([ngram_counts(texts[k]) for k in part]))
                scores[part], rejected[part] = found[1], found[2]
                for k, language in zip(part, found[0]):
                    languages[k] = language
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)],
                names=["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(classify, f"id {kind}, lang_pred string, score double, rejected boolean")
            .withColumnRenamed("id", id_col))


def run_language_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    found = classify_languages(docs, fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
