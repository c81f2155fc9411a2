"""Learned operators: held-out accuracy, gradients, fixed rules and odd rows."""

import random
import re

import numpy as np
import pytest

from shiftflow.llm import personal_data, sequence_tagger
from shiftflow.llm.labelled_samples import held_out
from shiftflow.llm.language_centroids import classify_languages, fit_languages
from shiftflow.llm.personal_data import KINDS, find_personal_data, fit_tagger, mask_personal_data, rule_spans
from shiftflow.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from shiftflow.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return read_table(spark, sf001, "documents")


def test_language_on_held_out_texts(docs):
    found = classify_languages(docs, fit_languages(docs)).where(held_out())
    right = [r["lang"] == r["lang_pred"] for r in found.join(docs, "doc_id").collect()]
    assert sum(right) >= 0.95 * len(right)


def test_language_of_odd_texts(spark, docs):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in classify_languages(odd, fit_languages(docs)).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] != "und"
    assert fit_languages(docs.limit(0)) is None
    assert classify_languages(odd, None).where("lang_pred != 'und'").count() == 0


def test_toxicity_follows_the_words_of_toxic_texts(spark):
    """Made-up texts: the toxic ones hold one of five words that no other text has."""
    chosen = random.Random(2)
    plain, marked = [f"word{k}" for k in range(500)], ["vile", "nasty", "awful", "rotten", "foul"]
    rows = []
    for k in range(600):
        text = chosen.choices(plain, k=80)
        if k % 4 == 0:
            text[chosen.randrange(80)] = chosen.choice(marked).upper() + "!!"
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    found = {r["doc_id"]: r["predicted"] for r in score_toxicity(table, model).where(held_out()).collect()}
    assert found == {k: toxic for k, _, toxic in rows if k in found} and len(found) > 80
    assert without_toxic(table, model).count() == 450
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r["predicted"] for r in score_toxicity(odd, model).collect()} == {0}
    untrained = fit_toxicity(table.drop("toxic"), table.drop("text").limit(0))
    assert score_toxicity(table, untrained).where("predicted = 1").count() == 0


def test_toxicity_of_inflected_words_in_a_rarer_language(spark):
    """Made-up texts in two languages: one marks toxic texts by a word, one by beginnings of words."""
    chosen, rows = random.Random(3), []
    endings = [a + b + c for a in "aeiou" for b in "klmnrst" for c in "aeiou"]
    for k in range(1_500):
        rare, toxic = k % 5 == 0, int(k % 15 < 3)
        text = [("dru" if rare else "word") + str(chosen.randrange(400)) for _ in range(80)]
        if not rare and toxic:
            text[chosen.randrange(80)] = "vile"
        elif rare and (toxic or k % 4 == 0):  # a single such word is ordinary
            for place in range(20, 32, 4) if toxic else [20]:
                text[place] = "grimmol" + chosen.choice(endings)
        rows.append((k, " ".join(text), toxic, rare))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, rare boolean")
    scored = score_toxicity(table, fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    found = scored.where(held_out()).join(table, "doc_id").collect()
    for rare in (False, True):
        toxic = [r["predicted"] for r in found if r["toxic"] and r["rare"] == rare]
        assert len(toxic) >= 10 and sum(toxic) >= 0.9 * len(toxic)
    assert not any(r["predicted"] for r in found if not r["toxic"])


def test_rules_equal_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    parts = ["a", "b.", "@", "@b.c", "%", "1", "25", "0.0", ".", "+4", " ", "-", "(", "é", "4111 1111-1111 1111", "256.1"]
    chosen = random.Random(4)
    for _ in range(5_000):
        text, want = "".join(chosen.choices(parts, k=chosen.randint(1, 14))), []
        for kind, pattern in enumerate(patterns):
            for found in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", found.group())
                luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10
                if (kind == 0 or kind == 1 and all(int(part) < 256 for part in found.group().split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and luhn == 0
                        or kind == 3 and 10 <= len(digits) <= 15):
                    want.append((found.start(), kind, found.end()))
        assert rule_spans(text) == sorted(want), repr(text)


def test_tagger_gradients():
    tagger, chosen = sequence_tagger.SequenceTagger(3), np.random.default_rng(0)
    classes, tags = chosen.integers(0, sequence_tagger.CHARACTERS, (2, 5)), chosen.integers(0, 3, (2, 5))

    def loss():
        scores = tagger._both(classes)[2] @ tagger.weights["out"] + tagger.weights["out_bias"]
        step, total = tagger.weights["step"], scores[:, 0]
        for t in range(1, 5):
            total = np.log(np.exp(total[:, :, None] + step).sum(axis=1)) + scores[:, t]
        gold = np.take_along_axis(scores, tags[:, :, None], 2).sum((1, 2)) + step[tags[:, :-1], tags[:, 1:]].sum(1)
        return (np.log(np.exp(total).sum(axis=1)) - gold).mean()

    slopes = tagger.gradients(classes, tags)
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slopes[name][at]) < 1e-6
        weights[at] += 1e-5


def test_tagger_finds_what_the_rules_find(spark, docs):
    """Addresses and numbers in these texts are made up."""
    chosen = random.Random(7)
    made = [lambda: f"{chosen.choice('abcd')}user{chosen.randint(1, 99)}@mail{chosen.randint(1, 9)}.org",
            lambda: ".".join(str(chosen.randint(0, 255)) for _ in range(4)),
            lambda: f"+{chosen.randint(1, 99)} {chosen.randint(100, 999)} {chosen.randint(100000, 9999999)}"]
    rows = [(k, f"some words before {chosen.choice(made)()} and after, item {chosen.randint(1, 50)}") for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = fit_tagger(table)
    held = [text for _, text in rows[:200]]
    want = {(k, span) for k, text in enumerate(held) for span in rule_spans(text)}
    got = {(k, span) for k, spans in enumerate(personal_data.tagged_spans(tagger, held)) for span in spans}
    assert len(want & got) >= 0.9 * len(want | got)

    odd = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "write to a@b.org or 1.2.3.4", 1)], "doc_id long, text string, spans int")
    found = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["by_rule"]]
             for r in find_personal_data(odd, tagger).collect()}
    assert found == {1: [], 2: [], 3: [(9, "email", 16), (20, "ip", 27)]}
    assert [r["text"] for r in mask_personal_data(odd, None).orderBy("doc_id").collect()] == \
        [None, "", "write to <email> or <ip>"]
    assert fit_tagger(table.limit(0)) is None and len(KINDS) == 4
