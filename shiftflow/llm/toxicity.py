"""Toxicity of texts by compression distance.

Two zstandard dictionaries are built, from words and beginnings of words typical of toxic and of
ordinary texts; beginnings also find inflected and compound words. A text is cut into
overlapping windows of words; a window that the toxic dictionary shortens more than the ordinary
one is closer to toxic text. Every word is written as 16 bytes derived from its typical
beginning, or else from the whole word, so that a known word saves the same however short it is.
Whole words hardly ever met in ordinary texts are written twice as long and so count twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.labelled_samples import held_out, sample_per_label
from shiftflow.llm.text_hashes import mix, word_beginnings
from shiftflow.session import stage
from shiftflow.sources.tables import read_table

WINDOW_WORDS = 32
# The dictionaries and the threshold are learned from about so many texts of each label.
SAMPLE_TEXTS = 2_000
COMMON_WORDS = 200
# Bytes of the beginnings that are compared besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
# A unit (a word or beginning) is typical of a class when so many of its texts have it, and its
# texts use it ten times as often as the other's. From a hundred times on a whole word counts
# twice; a beginning never does, since it also stands for words not seen yet.
TYPICAL_TEXTS = 5
TYPICAL_RATIO = 10
CERTAIN_RATIO = 100
MOST_UNITS = 4_096
# So many uses of one unit count in a text when units are chosen, and in a window.
COUNTED_USES = 4

_BLANKED = bytes(code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))


def _units(data: bytes) -> np.ndarray:
    """A row per word: its beginnings and the word itself."""
    return word_beginnings(data.translate(_BLANKED), BEGINNINGS)


def _written(units: np.ndarray, uses: np.ndarray, twice: np.ndarray) -> bytes:
    """16 or 32 bytes for every unit, others for each further use of it."""
    first = mix(units + uses.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    parts = [mix(first ^ np.uint64(0x5851F42D4C957F2D + k)) for k in range(4)]
    kept = np.ones((len(units), 4), bool)
    kept[:, 2:] = twice[:, None]
    return np.stack(parts, axis=1)[kept].tobytes()


def _earlier_uses(units: np.ndarray) -> np.ndarray:
    """How often each unit occurs before its place."""
    order = np.argsort(units, kind="stable")
    ordered, uses = units[order], np.empty(len(units), np.int64)
    uses[order] = np.arange(len(units)) - np.searchsorted(ordered, ordered, "left")
    return uses


class ToxicDictionaries:
    """Two dictionaries of one size, which end in the same common words.

    ``certain`` and ``likely`` are units typical of toxic texts; the certain ones count twice.
    """

    def __init__(self, certain: list[int], likely: list[int], ordinary: list[int], common: list[int]):
        self.parts, self.threshold = (certain, likely, ordinary, common), 8.0
        known = np.array([*certain, *likely, *ordinary], np.uint64)
        ranks = np.repeat([3, 2, 1], [len(certain), len(likely), len(ordinary)])
        order = np.argsort(known)
        self.known, self.ranks = known[order], ranks[order]

        def content(chosen):
            uses = np.repeat(np.arange(COUNTED_USES)[::-1], chosen.sum())
            return _written(np.tile(known[chosen], COUNTED_USES), uses,
                            np.tile(ranks[chosen] == 3, COUNTED_USES))

        toxic, other = content(ranks > 1), content(ranks == 1)
        shared = _written(np.array(common, np.uint64), np.zeros(len(common)), np.zeros(len(common), bool))
        size = max(len(toxic), len(other), 16)
        self.compressors = []
        for own, seed in ((toxic, 1), (other, 2)):
            filler = mix(np.arange((size - len(own)) // 8, dtype=np.uint64) + np.uint64(seed << 40))
            data = zstandard.ZstdCompressionDict(filler.tobytes() + own + shared,
                                                 dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compressors.append(zstandard.ZstdCompressor(
                level=5, dict_data=data, write_content_size=False, write_dict_id=False))

    def __reduce__(self):
        return _rebuilt, (*self.parts, self.threshold)

    def _read(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The unit as which each word is written, and its rank: 2 and 3 are toxic, 0 is unknown."""
        units = _units(data)
        places = np.searchsorted(self.known, units)
        places[places == len(self.known)] = 0
        ranks = np.where(self.known[places] == units, self.ranks[places], 0)
        best = ranks.argmax(axis=1)
        rows = np.arange(len(units))
        rank = ranks[rows, best]
        return np.where(rank > 0, units[rows, best], units[:, -1]), rank

    def gain(self, data: bytes) -> float:
        """Bytes by which the toxic dictionary shortens the text's most toxic window more.

        Windows without any toxic unit gain nothing and are not compressed.
        """
        if not len(self.known):
            return 0.0
        units, ranks = self._read(data)
        toxic, ordinary = (c.compress for c in self.compressors)
        step, most = WINDOW_WORDS // 2, 0
        met = np.unique(np.flatnonzero(ranks > 1) // step)
        for start in np.unique(np.concatenate((met, np.maximum(met, 1) - 1))) * step:
            part = units[start:start + WINDOW_WORDS]
            window = _written(part, _earlier_uses(part), ranks[start:start + WINDOW_WORDS] == 3)
            most = max(most, len(ordinary(window)) - len(toxic(window)))
        return float(most)

    def score(self, data: bytes) -> float:
        """0 to 1; at least a half when the gain reaches the calibrated threshold."""
        return float(1 / (1 + np.exp((self.threshold - self.gain(data)) / 4)))


def _rebuilt(certain, likely, ordinary, common, threshold) -> ToxicDictionaries:
    model = ToxicDictionaries(certain, likely, ordinary, common)
    model.threshold = threshold
    return model


def _calibrated(gains: np.ndarray, toxic: np.ndarray) -> float:
    """The gain from which on calling a text toxic gives the best F1 on the sample."""
    order = np.argsort(-gains, kind="stable")
    gains, hits = gains[order], np.cumsum(toxic[order])
    quality = 2 * hits / (np.arange(1, len(gains) + 1) + toxic.sum())
    last_of_value = np.append(gains[1:] != gains[:-1], True)
    at = int(np.argmax(np.where(last_of_value & (gains > 0), quality, -1)))
    lower = gains[gains < gains[at]]
    return float((gains[at] + (lower.max() if len(lower) else 0)) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> ToxicDictionaries:
    """Learn dictionaries and threshold from labelled texts outside the held-out fold.

    Without any labelled text the model finds nothing toxic.
    """
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = sample_per_label(labelled.where(~held_out("id")), "toxic", "id", sample_texts)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # At most about twice ``sample_texts`` ids.
    sample = stage(texts.join(F.broadcast(chosen), "id").where("text is not null")
                   .select("toxic", "text"), "toxicity-sample")

    def counted(batches):
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for label in np.unique(labels):
                texts = batch.column(1).filter(pa.array(labels == label)).to_pylist()
                found = [np.unique(_units(data), return_counts=True) for data in texts]
                units, places = np.unique(np.concatenate([u for u, _ in found]), return_inverse=True)
                uses = np.concatenate([np.minimum(n, COUNTED_USES) for _, n in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(units), label, np.int32)), pa.array(units.view(np.int64)),
                     pa.array(np.bincount(places, minlength=len(units)).astype(np.int64)),
                     pa.array(np.bincount(places, uses, len(units)).astype(np.int64))],
                    names=["toxic", "unit", "texts", "uses"])

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}

    def of(label, column):
        return F.sum(F.when(F.col("toxic") == label, F.col(column)).otherwise(0))

    # How often a text of one class uses the unit, over the other; one more use avoids zeros.
    more = [(F.col(f"uses{k}") / max(1, sizes.get(k, 0))) / ((F.col(f"uses{1 - k}") + 1) / max(1, sizes.get(1 - k, 0)))
            for k in (0, 1)]
    units = stage(sample.mapInArrow(counted, "toxic int, unit long, texts long, uses long")
                  .where("unit != 0").groupBy("unit")
                  .agg(*[of(k, c).alias(f"{c}{k}") for k in (0, 1) for c in ("texts", "uses")])
                  .where(F.greatest("texts0", "texts1") >= TYPICAL_TEXTS)
                  .select("unit", "texts0", "texts1", more[0].alias("ordinary"), more[1].alias("toxic")),
                  "toxicity-units")

    def typical(label, ratio):
        rows = units.where((F.col(f"texts{label}") >= TYPICAL_TEXTS) & (F.col(ratio) >= TYPICAL_RATIO))
        return [(row["unit"] & (1 << 64) - 1, row[ratio])
                for row in rows.orderBy(F.desc(ratio), "unit").limit(MOST_UNITS).collect()]

    toxic, ordinary = typical(1, "toxic"), [unit for unit, _ in typical(0, "ordinary")]
    common = [row["unit"] & (1 << 64) - 1 for row in units.where(F.greatest("ordinary", "toxic") < TYPICAL_RATIO)
              .orderBy(F.desc(F.col("texts0") + F.col("texts1")), "unit").limit(COMMON_WORDS).collect()]
    certain = {unit for unit, ratio in toxic if ratio >= CERTAIN_RATIO and unit & 1}
    likely = [unit for unit, _ in toxic if unit not in certain]
    model = ToxicDictionaries(sorted(certain), likely, ordinary, common)
    if toxic:
        sent = docs.sparkSession.sparkContext.broadcast(model)

        def gains(batches):
            for batch in batches:
                found = [float(sent.value.gain(data)) for data in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())],
                                                 names=["toxic", "gain"])

        known = sample.mapInArrow(gains, "toxic int, gain double").toPandas()
        model.threshold = _calibrated(known["gain"].to_numpy(), known["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicDictionaries, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document: ``score`` (0 to 1) and ``predicted`` (1 from a half on, else 0).

    All windows of the whole text count. NULL and empty texts score as texts without any
    toxic window.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = sent.value
        for batch in batches:
            scores = [model.score(data or b"") for data in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, model: ToxicDictionaries, text_col: str = "text") -> DataFrame:
    """The rows whose text is not predicted to be toxic, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([sent.value.score(data or b"") < 0.5 for data in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
