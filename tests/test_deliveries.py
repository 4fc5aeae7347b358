"""Deliveries that overlap, taken into a log kept by day."""

from __future__ import annotations

import os
from collections import Counter

from adlog.functions.schema import LOG_COLUMNS
from adlog.sources.deliveries import read_deliveries, take_delivery
from adlog.sources.log import read_log
from tests.rows import blank_row, log_df

MONDAY, TUESDAY = "2026-03-02 10:00:00", "2026-03-03 10:00:00"


def held(spark, store) -> Counter:
    return Counter((r.requestdate, r.appid, repr(r.winprice)) for r in read_deliveries(spark, store).collect())


def files(store) -> dict:
    found = [os.path.join(folder, name) for folder, _, names in os.walk(store) for name in names if name.endswith(".parquet")]
    return {path: os.path.getmtime(path) for path in found}


def test_rows_sent_again_count_once_and_late_ones_count(spark, scratch_dir):
    store = f"{scratch_dir}/log"
    row = lambda at, app, price=0.0: blank_row(requestdate=at, appid=app, winprice=price)
    nan = float("nan")
    first = [row(MONDAY, "a")] * 3 + [row(MONDAY, "b", nan), row(TUESDAY, "a"), row("", "a"), row("2026/03/02 1", "a"), row("2026-03", "ü", -0.0)]
    second = [row(MONDAY, "a")] * 350 + [row(MONDAY, "b", nan)] * 2 + [row("", "a"), row("2026-03", "ü", 0.0), row("2026-03-01 09:00:00", "late")]

    got = {r.day: tuple(r)[1:] for r in take_delivery(log_df(spark, first), store).collect()}
    assert got == {"2026-03-02": (0, 4, 4, 4), "2026-03-03": (0, 1, 1, 1), "": (0, 1, 1, 1), "2026/03/02": (0, 1, 1, 1), "2026-03": (0, 1, 1, 1)}
    old = files(store)

    got = {r.day: tuple(r)[1:] for r in take_delivery(log_df(spark, second), store).collect()}
    assert got == {
        "2026-03-01": (0, 1, 1, 1), "2026-03-02": (4, 352, 348, 352), "2026-03-03": (1, 0, 0, 1),
        "": (1, 1, 0, 1), "2026/03/02": (1, 0, 0, 1), "2026-03": (1, 1, 0, 1),
    }
    now = files(store)
    assert old.items() <= now.items()
    assert not [path for path in now.keys() - old.keys() if "2026-03-03" in path or "undated" in path]

    content = held(spark, store)
    assert content[(MONDAY, "a", "0.0")] == 350 and content[(MONDAY, "b", "nan")] == 2 and content.total() == 357
    for again in (first, second):
        assert all(r.added == 0 and r.stored == r.total for r in take_delivery(log_df(spark, again), store).collect())
    assert held(spark, store) == content
    assert read_log(spark, store).select(LOG_COLUMNS).count() == 357


def test_an_empty_delivery_changes_nothing(spark, scratch_dir):
    store = f"{scratch_dir}/log"
    assert take_delivery(log_df(spark, []), store).collect() == []
    assert take_delivery(log_df(spark, [blank_row(requestdate=MONDAY)]), store).first().total == 1
    assert take_delivery(log_df(spark, []), store).first()[1:] == (1, 0, 0, 1)
