"""Apps with similar users, against comparing all sets of users."""

from __future__ import annotations

import random

from adlog.operators import similar_apps as operator
from adlog.operators.similar_apps import similar_apps
from tests.rows import blank_row, log_df


def test_both_ways_of_counting_match_the_sets(spark):
    draw, audiences, rows = random.Random(5), {}, []
    for user in range(60):
        for app in draw.sample(range(40), draw.choice([1, 2, 3, 30, 40])):
            rows.append(blank_row(imei=f"u{user}", appid=f"app{app}"))
            audiences.setdefault(f"app{app}", set()).add(user)
    rows += rows[:40] + [blank_row(appid="nobody"), blank_row(imei="u1"), blank_row(imei="alone", appid="alone"), {**blank_row(imei="u1"), "appid": None}]
    expected = []
    for a, mine in audiences.items():
        others = [(len(mine & its) / len(mine | its), len(mine & its), b) for b, its in audiences.items() if b != a and mine & its]
        best = sorted(others, key=lambda x: (-x[0], -x[1], x[2]))[:4]
        expected += [(a, i + 1, b, shared, similarity) for i, (similarity, shared, b) in enumerate(best)]
    for many, block in ((100, 1024), (5, 7), (1, 1024)):
        got = [tuple(r) for r in similar_apps(log_df(spark, rows), k=4, many=many, block=block).collect()]
        assert sorted(got) == sorted(expected)


def test_users_meet_blocks_only_if_that_is_less_work(spark, monkeypatch):
    """120 apps of one user would each meet all 150 blocks; 600 apps are worth meeting two."""
    multiply, dealt = operator._multiplied_pairs, []
    monkeypatch.setattr(operator, "_multiplied_pairs", lambda sets, n, size: dealt.append(sets.count()) or multiply(sets, n, size))
    rows = [blank_row(imei="u", appid=f"a{i}") for i in range(120)] + [blank_row(imei=f"v{i}", appid=f"b{i}") for i in range(30)]
    assert similar_apps(log_df(spark, rows), block=1).count() == 1200 and sum(dealt) == 0
    rows = [blank_row(imei="u", appid=f"a{i}") for i in range(600)]
    assert similar_apps(log_df(spark, rows), block=300).count() == 6000 and sum(dealt) == 1


def test_no_rows(spark):
    assert similar_apps(log_df(spark, [])).collect() == []
