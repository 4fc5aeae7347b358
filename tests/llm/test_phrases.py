"""Collocations against counting every phrase."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adlog.llm import phrases
from adlog.llm.phrases import collocations

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(rows, least, top):
    uses, total = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            uses.update((lang or "und", *words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    out = []
    for lang in total:
        able = {p[1:]: n for p, n in uses.items() if p[0] == lang and n >= least}
        inside = Counter()
        for p, n in able.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], n)
        scored = []
        for p, a in able.items():
            if len(p) > 1 and 100 * inside[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (able[p[:k]] + able[p[k:]]), k, able[p[:k]], able[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up(draw, count):
    names = [f"w{i}" for i in range(25)] + ["Éa", "x'y", "Q"]
    fixed = ["New  york city", "as well as", "in\tspite of the", "Q"]
    for doc in range(count):
        parts = [draw.choice(fixed) if draw.random() < 0.15 else draw.choices(names, [1 / (i + 1) for i in range(len(names))])[0] for _ in range(draw.randint(0, 60))]
        yield doc, "".join(p + draw.choice([" "] * 8 + [", ", ".", "\n", "  "]) for p in parts), draw.choice(["en", "de", None])


@pytest.mark.parametrize("sample", [8, 400])
def test_same_as_counting_every_phrase(spark, monkeypatch, sample):
    """With a sample of next to nothing, further passes find what it missed."""
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    rows = [*made_up(random.Random(6), 700), (700, None, "en"), (701, "", None), (702, "New york " * 3000, "fr"), (702, "!,. \n", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    got = collocations(docs, least=12, top=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, 12, 60)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0

def test_counting_takes_little_memory():
    """A task's memory depends neither on its number of texts nor on how many phrases they have."""
    texts = [" ".join(f"w{doc}x{i}" for i in range(1500)) for doc in range(600)]
    ids = np.arange(len(texts))
    batch = pa.RecordBatch.from_pydict({"text": texts, "language": ids * 0, "doc_id": ids})
    count = phrases._counted(lambda found, size: found.whole[size - 1], range(1, 5))
    tracemalloc.start()
    n = sum(part.num_rows for part in count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 600 * (4 * 1500 - 6)
    assert peak < 80e6, peak
