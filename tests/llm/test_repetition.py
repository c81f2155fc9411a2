"""Near-duplicates, repeated passages and benchmark leaks against brute-force versions."""

import hashlib
import random

from shiftflow.llm import near_duplicates
from shiftflow.llm.benchmark_leaks import find_leaks
from shiftflow.llm.components import connected_components
from shiftflow.llm.near_duplicates import near_duplicate_groups
from shiftflow.llm.repeated_passages import WINDOW, without_repeated_passages


def words(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()


def shingles(text, width=None):
    """Runs of ``width`` words; without it of five, or the whole text if it is shorter."""
    found = words(text)
    width = width or min(5, len(found))
    return {tuple(found[k:k + width]) for k in range(len(found) - width + 1)} if found else set()


def edited_texts(count, seed, length=60):
    """Made-up texts, half of them copies of an earlier one with some words changed."""
    chosen = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(count):
        text = chosen.choices(vocabulary, k=chosen.randint(1, 2 * length))
        if texts and chosen.random() < 0.6:
            text = list(chosen.choice(texts[:12]))
            for _ in range(chosen.randint(0, 3)):
                text[chosen.randrange(len(text))] = chosen.choice(vocabulary)
        texts.append(text)
    return [" ".join(text) for text in texts]


def smallest_reachable(names, linked):
    root = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    chosen = random.Random(1)
    links = [(chosen.randrange(300), chosen.randrange(300)) for _ in range(170)] + [(400 + k, 401 + k) for k in range(60)]
    want = smallest_reachable({n for link in links for n in link}, links)
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = edited_texts(250, 5) + [None, "", " \n", "One two", "one  TWO", "one two three"]
    sets = {k: shingles(text) for k, text in enumerate(texts)}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, root int")
    for block in (1_500, 7):  # whole groups in one task, and groups cut into blocks
        monkeypatch.setattr("shiftflow.llm.near_duplicates.BLOCK_DOCS", block)
        rows = near_duplicate_groups(docs).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == want
        assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_chains_of_half_similar_texts_cost_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 10)
    placed, place = [], near_duplicates._across_components

    def counted(*tables):
        blocks = place(*tables)
        placed.append(blocks.count())
        return blocks

    monkeypatch.setattr(near_duplicates, "_across_components", counted)
    for n in (200, 800):  # every text shares two thirds of its words with the next one
        docs = spark.createDataFrame([(k, " ".join(f"w{30 * k + j}" for j in range(90))) for k in range(n)],
                                     "doc_id long, text string")
        assert near_duplicate_groups(docs).where("kept").count() == n
    assert 0 < placed[1] < 6 * placed[0]


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, near_duplicate_groups(docs).collect())) == sorted(
        map(str, [*near_duplicate_groups(docs.where("doc_id = 1")).collect(),
                  *near_duplicate_groups(docs.where("doc_id is null")).collect()]))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def without_windows_seen_before(rows):
    seen, kept = set(), {}
    for name, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - WINDOW + 1):
            window = data[k:k + WINDOW]
            if window in seen:
                gone[k:k + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        kept[name] = bytes(byte for byte, out in zip(data, gone) if not out)
    return kept


def test_repeated_passages_equal_brute_force(spark):
    texts = edited_texts(120, 9, 90) + ["x" * 700, "ab" * 400, "é" * 120, None, "", "short", "y" * 99, "z" * 100]
    texts += [texts[3] + " tail", "head " + texts[3], texts[3]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, text, 0) for k, text in rows], "doc_id long, text string, key int")
    got = {r["doc_id"]: r for r in without_repeated_passages(docs).collect()}
    want = without_windows_seen_before(rows)
    assert {k: hashlib.sha256(r["kept"]).digest() for k, r in got.items()} == \
        {k: hashlib.sha256(data).digest() for k, data in want.items()}
    assert all(r["n_removed"] == len((texts[k] or "").encode()) - len(want[k]) for k, r in got.items())
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_leaks_equal_brute_force(spark):
    items = edited_texts(40, 2, 30) + ["tiny item", "", None]
    chosen = random.Random(4)
    docs = [" ".join(["noise", *words(chosen.choice(items))[:chosen.randint(5, 60)], *edited_texts(3, k, 40)])
            for k in range(80)] + ["Tiny  ITEM", None, ""]
    docs += ["a tiny item inside", "tiny, item", "item"]
    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if shingles(item)
            and 100 * len(shingles(item) & shingles(text, min(5, len(words(item))))) >= 75 * len(shingles(item))}
    assert (len(docs) - 3, items.index("tiny item")) in want
    got = find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want
    assert len(want) > 10
