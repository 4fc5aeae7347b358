"""Near-duplicate groups against all pairs compared."""

import random
import time
from itertools import combinations

import numpy as np

from adlog.llm import near_duplicates
from adlog.llm.near_duplicates import _grown_groups, first_of_each_group, near_duplicate_groups


def by_hand(rows, length=5):
    sets = {}
    for doc, text in rows:
        ws = (text or "").encode().lower().split()
        sets[doc] = {tuple(ws[i : i + length]) for i in range(max(1, len(ws) - length + 1))} if ws else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


def made_up_texts(seed, count):
    """Copies of a few texts with words changed, from none to many."""
    draw = random.Random(seed)
    base = [[f"w{draw.randint(0, 500)}" for _ in range(n)] for n in (3, 8, 60, 200, 200)]
    rows = []
    for doc in range(count):
        text = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 2, 3, 5])):
            text[draw.randrange(len(text))] = draw.choice(["new", f"x{draw.randint(0, 99)}", "W7"])
        rows.append((doc * 7 % count, " ".join(text).upper() if draw.random() < 0.1 else "\n".join(text)))
    return [*rows, (1000, None), (1001, ""), (1002, " \t"), (1003, "one"), (1004, "ONE"), (1005, "é É"), (1006, "É É")]


def test_groups_match_all_pairs(documents, monkeypatch):
    for seed, block in ((1, near_duplicates.BLOCK_SHINGLES), (2, 700)):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        rows = made_up_texts(seed, 150)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(rows).repartition(4)).collect()}
        assert got == by_hand(rows)


def test_odd_rows(documents):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (5, text + " more"), (5, "other words here"), (7, "other words here"), (8, None), (8, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(rows)).collect())
    assert got == [(0, 26, None), (5, 1, None), (5, 27, None), (7, 1, None), (8, 0, 8), (8, 0, 8)]
    assert near_duplicate_groups(documents([])).count() == 0
    assert sorted(r.doc_id or 0 for r in first_of_each_group(documents(rows)).collect()) == [0, 8, 8]


def test_texts_made_from_one_template_are_told_apart_quickly():
    """40,000 sets that share 14 of 20 shingles, and some true copies among them."""
    count = 40_000
    own = np.arange(count * 6, dtype=np.uint64).reshape(count, 6) + np.uint64(100)
    sets = np.concatenate((np.tile(np.arange(14, dtype=np.uint64), (count, 1)), own), 1)
    sets[1::100, :19] = sets[::100, :19]
    began = time.monotonic()
    root = _grown_groups(sets.ravel(), np.arange(count + 1) * 20, 80)
    assert time.monotonic() - began < 60
    expected = np.arange(count)
    expected[1::100] = expected[::100]
    assert (root == expected).all()
