"""Spelling variants against comparing all pairs of words."""

import random

import pytest

from adlog.llm.spelling import near_words, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def test_near_words_are_all_pairs_one_edit_apart(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abiéÿ", k=draw.randint(1, 6))) for _ in range(900)} | {"x" * 5000, "x" * 5001}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n int")
    expected = sorted((a, b, len(b)) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b))
    assert sorted(tuple(r) for r in near_words(table).collect()) == expected


def test_forms_and_roots(spark):
    uses = {"lettering": 150, "letering": 30, "leterin": 6, "letterinc": 31, "unlike": 9, "short": 99, "rarely": 4, None: 7}
    words = spark.createDataFrame([(w,) for w, n in uses.items() for _ in range(n)], "word string")
    assert sorted(tuple(r) for r in spelling_variants(words).collect()) == [
        ("leterin", "letering", "lettering", 6, 1, 30),
        ("letering", "lettering", "lettering", 30, 2, 150),
        ("letterinc", None, "letterinc", 31, 1, None),
        ("lettering", None, "lettering", 150, 2, None),
        ("unlike", None, "unlike", 9, 0, None),
    ]
    assert spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(words, least_ratio=1)


def test_words_of_texts(documents):
    docs = documents([(1, "Ab-ÉCOLE \u212anow\u0130t Über2x"), (2, None), (3, ""), (3, "12 !")])
    assert [r.word for r in words_of(docs).collect()] == ["ab", "École", "now", "t", "Über", "x"]
