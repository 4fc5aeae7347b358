"""Passage removal against a plain reading of its rule."""

import random

from adlog.llm.substring_dedup import remove_repeats


def by_hand(rows, window):
    """Every window of every text compared with all that start earlier."""
    seen = {}
    for doc, text in rows:
        ws = (text or "").encode().split()
        for i in range(len(ws) - window + 1):
            key = tuple(ws[i : i + window])
            seen[key] = min(seen.get(key, (doc, i)), (doc, i))
    out = {}
    for doc, text in rows:
        ws = (text or "").encode().split()
        gone = {i + j for i in range(len(ws) - window + 1) if seen[tuple(ws[i : i + window])] < (doc, i) for j in range(window)}
        out[doc] = (" ".join(w.decode() for i, w in enumerate(ws) if i not in gone), len(ws), len(gone))
    return out


def made_up_texts(seed):
    """Random words with copied passages of many lengths, overlaps and runs of one word."""
    draw = random.Random(seed)
    words = ["é", "b", "cc", "d.", "the", "of", " x", "\x1cq"]
    passages = [[draw.choice(words) for _ in range(draw.randint(3, 60))] for _ in range(6)]
    rows = []
    for doc in range(60):
        parts = [draw.choice(passages)[draw.randint(0, 3) :] if draw.random() < 0.5 else [draw.choice(words) for _ in range(draw.randint(0, 30))] for _ in range(draw.randint(0, 5))]
        rows.append((doc * 3 - 20, draw.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    return [*rows, (500, None), (501, ""), (502, "z " * 100), (503, "z " * 30), (504, " \n ")]


def test_keeps_the_words_that_the_rule_keeps(documents):
    for seed, window in ((1, 20), (2, 6), (3, 7)):
        rows = made_up_texts(seed)
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(documents(rows).repartition(5), window).collect()}
        assert got == by_hand(rows, window)


def test_odd_rows(spark, documents):
    passage = " ".join(f"w{i}" for i in range(30))
    twice = [(1, passage), (1, passage), (None, passage), (2, "a " + passage), (2, "other text")]
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in remove_repeats(documents(twice)).collect())
    assert got == [(0, passage, 0), (1, "", 30), (1, "", 30), (2, "a", 30), (2, "other text", 0)]
    alone = [(1, passage), (1, passage)]
    assert [r.text for r in remove_repeats(documents(alone)).collect()] == [passage, passage]
    assert remove_repeats(documents([])).count() == 0


def test_columns_that_clash_are_passed_on(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "s", "r", 5)], "doc_id long, text string, id int, spans string, row string, n_words int")
    got = remove_repeats(docs).collect()[0].asDict()
    assert got == {"doc_id": 1, "text": "a b", "id": 7, "spans": "s", "row": "r", "n_words": 2, "n_removed": 0}
