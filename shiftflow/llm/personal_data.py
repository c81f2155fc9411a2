"""Personal data in texts: fixed rules, and a trained tagger for what they miss.

E-mail addresses, IP addresses, card and phone numbers that keep to their usual form are found
by rules. A character tagger is trained on such labelled spans and reads every part of a text
that has a digit or an ``@``, without which none of the four kinds can occur. Its overlapping
windows are reconciled into one sequence of tags; spans of it that touch no rule's span are added.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.labelled_samples import held_out
from shiftflow.llm.sequence_tagger import SequenceTagger, character_classes
from shiftflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
WIDTH, STRIDE = 64, 32
# The tagger learns from about so many texts with a digit or an @, two windows of each.
SAMPLE_TEXTS = 1_500
LEAST_WINDOWS = 50

_HINT = re.compile("[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
Span = tuple[int, int, int]  # start, number of the kind, end


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans of the four kinds by their fixed rules, in order of start and kind."""
    if not _HINT.search(text):
        return []
    spans, free, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        free = domain.end() if domain else sign + 1
        if domain:
            spans.append((start, 0, free))
        sign = text.find("@", free)
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found.group().split(".")):
            spans.append((found.start(), 1, found.end()))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for found in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", found.group())
            if least <= len(digits) <= most and (kind == 3 or _passes_luhn(digits)):
                spans.append((found.start(), kind, found.end()))
    return sorted(spans)


def window_starts(text: str) -> list[int]:
    """Overlapping windows over all parts of a text that have a digit or an @."""
    starts, at, found = [], 0, _HINT.search(text)
    while found:
        at = max(at, found.start() // STRIDE * STRIDE - STRIDE, 0)
        while at <= found.start():
            starts.append(at)
            at += STRIDE
        found = _HINT.search(text, max(at - STRIDE, found.end()))
    return starts


def _windows(classes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate((classes, np.full(WIDTH, 4)))
    return padded[np.array(starts)[:, None] + np.arange(WIDTH)]


def _tags(text: str, spans: list[Span]) -> np.ndarray:
    """0 outside; 2k + 1 on the first character of a span of kind k, 2k + 2 on its others."""
    tags = np.zeros(len(text) + WIDTH, np.int64)
    for start, kind, end in reversed(spans):
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               sample_texts: int = SAMPLE_TEXTS) -> SequenceTagger | None:
    """Train on spans in a bounded sample of texts outside the held-out fold.

    Gives None when too few texts have any digit or @.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where(~held_out("id") & F.col("text").rlike(_HINT.pattern))

    def windows(batches):
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                starts, tags, classes = window_starts(text), _tags(text, rule_spans(text)), character_classes(text)
                chosen = sorted(starts, key=lambda s: (-np.count_nonzero(tags[s:s + WIDTH]), s))
                for start in {chosen[0], starts[len(text) % len(starts)]}:
                    both = np.concatenate((_windows(classes, [start])[0], tags[start:start + WIDTH]))
                    found.append(both.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["window"])

    share = sample_texts / max(1, rows.count())
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = sorted(bytes(row[0]) for row in rows.where(part < share).mapInArrow(windows, "window binary").collect())
    if len(sample) < LEAST_WINDOWS:
        return None
    both = np.frombuffer(b"".join(sample), np.uint8).reshape(-1, 2 * WIDTH).astype(np.int64)
    tagger = SequenceTagger(2 * len(KINDS) + 1)
    tagger.fit(both[:, :WIDTH], both[:, WIDTH:])
    return tagger


def tagged_spans(tagger: SequenceTagger, texts: list[str]) -> list[list[Span]]:
    """Spans by the tagger; every character takes its tag from the window it is deepest in."""
    starts = [window_starts(text) for text in texts]
    classes = [_windows(character_classes(t), s) for t, s in zip(texts, starts) if s]
    if not classes:
        return [[] for _ in texts]
    windows = np.concatenate(classes)
    tags = np.concatenate([tagger.decode(windows[k:k + 4096]) for k in range(0, len(windows), 4096)])
    found, row, middle = [], 0, (WIDTH - STRIDE) // 2
    for text, own in zip(texts, starts):
        whole = np.zeros(len(text) + WIDTH, np.int64)
        for k, start in enumerate(own):
            follows = k > 0 and own[k - 1] == start - STRIDE
            whole[start + follows * middle:start + WIDTH] = tags[row + k, follows * middle:]
        row += len(own)
        found.append(_spans_of(whole[:len(text)]))
    return found


def _spans_of(tags: np.ndarray) -> list[Span]:
    spans, marked = [], np.flatnonzero(tags)
    for at in marked.tolist():
        kind = (int(tags[at]) - 1) // 2
        if spans and spans[-1][2] == at and spans[-1][1] == kind and tags[at] % 2 == 0:
            spans[-1] = (spans[-1][0], kind, at + 1)
        elif tags[at] % 2:
            spans.append((at, kind, at + 1))
    return spans


def _plausible(text: str, span: Span) -> bool:
    """Whether an added span has what its kind cannot lack."""
    part = text[span[0]:span[2]]
    digits = sum("0" <= char <= "9" for char in part)
    return "@" in part[1:-1] if span[1] == 0 else digits >= (0, 4, 12, 9)[span[1]]


def all_spans(texts: list[str], tagger: SequenceTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the rules' spans, and these together with what the tagger adds."""
    ruled = [rule_spans(text) for text in texts]
    tagged = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
    result = []
    for text, base, more in zip(texts, ruled, tagged):
        added = [s for s in more if _plausible(text, s) and all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
        result.append((base, sorted(base + added)))
    return result


def find_personal_data(docs: DataFrame, tagger: SequenceTagger | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: ``spans``, an array of (``start``, ``kind``, ``end``, ``by_rule``).

    Positions are characters (code points), the end exclusive, in order of start. NULL and empty
    texts have no spans. Without a tagger only the rules count.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    kind_of = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("by_rule", pa.bool_())])

    def find(batches):
        for batch in batches:
            found = []
            for start in range(0, len(batch), 500):
                texts = [text or "" for text in batch.column(1).slice(start, 500).to_pylist()]
                for base, spans in all_spans(texts, sent.value):
                    ruled = set(base)
                    found.append([(s[0], KINDS[s[1]], s[2], s in ruled) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[dict(zip(("start", "kind", "end", "by_rule"), s)) for s in spans]
                                            for spans in found], pa.list_(kind_of))], names=["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(find, f"id {kind}, spans array<struct<start:long,kind:string,end:long,by_rule:boolean>>")
            .withColumnRenamed("id", id_col))


def mask_personal_data(docs: DataFrame, tagger: SequenceTagger | None, text_col: str = "text") -> DataFrame:
    """The same rows with each found span replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced as one, by the kind of the first.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    place = docs.columns.index(text_col)

    def mask(batches):
        for batch in batches:
            masked = []
            for start in range(0, len(batch), 500):
                texts = batch.column(place).slice(start, 500).to_pylist()
                for text, (_, spans) in zip(texts, all_spans([t or "" for t in texts], sent.value)):
                    parts, at = [], 0
                    for first, kind, end in spans:
                        if first >= at:
                            parts += [text[at:first], f"<{KINDS[kind]}>"]
                        at = max(at, end)
                    masked.append(text if text is None else "".join(parts) + text[at:])
            yield batch.set_column(place, batch.schema.field(place), pa.array(masked, batch.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the rules' spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, fit_tagger(docs))
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["by_rule"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
