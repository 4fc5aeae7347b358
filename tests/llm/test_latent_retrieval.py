"""Benchmark items in documents: copies, rewordings, and clean texts."""

import random
from itertools import product

import numpy as np

from adlog.llm import latent_retrieval
from adlog.llm.latent_retrieval import common_words, with_leaks, without_leaks

ITEM = "item_id long, text string"


def test_finds_copies_and_rewordings_only(spark, documents, monkeypatch):
    draw = random.Random(6)
    ends = ("a", "er", "on", "ing", "ous", "ist")
    words = [f"{a}{b}{c}" for a, b, c in product("bcdfghklmnprstvw", ends, ends)]
    text = lambda n: [draw.choice(["the", "of", "and", draw.choice(words)]) for _ in range(n)]
    items = [text(draw.randint(15, 60)) for _ in range(12)]
    rows, expected = [], {}
    for doc in range(300):
        body = text(draw.randint(0, 300))
        if doc % 5 == 0:
            item = draw.randrange(12)
            copied = [w.upper() + "," if draw.random() < 0.3 else w for w in items[item]]
            if doc % 10 == 0:  # reworded: every seventh word goes
                copied = [w for i, w in enumerate(copied) if i % 7]
            at = draw.randint(0, len(body))
            body[at:at] = copied
            expected[doc] = item
        rows.append((doc, " ".join(body)))
    rows += [(1000, None), (1001, ""), (1002, "the")]
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (50, None), (51, "")], ITEM)
    for size in (2000, 5):
        monkeypatch.setattr(latent_retrieval, "ITEMS", size)
        found = {r.doc_id: [x.item_id for x in r.leaks] for r in with_leaks(documents(rows).repartition(3), benchmark).collect()}
        assert len(found) == len(rows)
        assert {doc: [item] for doc, item in expected.items()} == {doc: own for doc, own in found.items() if own}
    assert without_leaks(documents(rows), benchmark).count() == len(rows) - len(expected)


def test_finds_copies_of_long_items(spark, documents):
    draw = random.Random(8)
    words = ["".join(x) for x in product("bdfgklmnprst", "aeiou", "bdfgklmnprst")]
    text = lambda n: [draw.choice(["the", "of"]) if draw.random() < 0.3 else draw.choice(words) for _ in range(n)]
    items = [text(n) for n in (100, 150, 200, 300, 400) for _ in range(6)]
    rows = [(i, " ".join(text(100) + item + text(100))) for i, item in enumerate(items)]
    rows += [(100 + i, " ".join(text(300))) for i in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], ITEM)
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in with_leaks(documents(rows), benchmark).collect()}
    assert found == {doc: [doc] if doc < 100 else [] for doc, _ in rows}


def test_odd_tables(spark, documents):
    nothing = spark.createDataFrame([], ITEM)
    some = spark.createDataFrame([(None, "one two three four five six seven"), (1, None)], ITEM)
    docs = documents([(None, "say one two three four five six seven eight"), (2, "x"), (2, "x")])
    assert without_leaks(docs, nothing).count() == 3
    assert sorted(r.doc_id for r in without_leaks(docs, some).collect()) == [2, 2]
    assert without_leaks(documents([]), some).count() == 0


def test_common_words_against_the_table_method():
    draw = np.random.default_rng(2)
    for _ in range(50):
        a, b = draw.integers(0, 6, draw.integers(0, 80)), draw.integers(-1, 6, draw.integers(0, 90))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in product(range(len(a)), range(len(b))):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert common_words(a, b) == best[-1, -1]


def test_short_items_are_found_word_for_word(documents):
    """Copies of items with 5 to 14 words in ordinary texts, and none in texts without them."""
    draw = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 2) for i in range(3000)]
    text = lambda k: draw.choices(words, weights, k=k)
    items = [(i, " ".join(text(5 + i % 10))) for i in range(100)]
    rows = []
    for i, item in items:
        own = text(200)
        place = draw.randint(0, 200)
        rows.append((i, " ".join([*own[:place], item, *own[place:]])))
    rows += [(1000 + i, " ".join(text(200))) for i in range(400)]
    docs = documents(rows)
    benchmark = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, x.item_id) for r in with_leaks(docs, benchmark).collect() for x in r.leaks}
    standing = {(d, i) for d, t in rows for i, item in items if f" {item} " in f" {t} "}
    assert found <= standing
    assert len(found) >= 0.95 * len(standing) >= 95
