"""Clicks, frequencies, bids and the click model on small logs."""

from __future__ import annotations

import bisect
import math
import random
from datetime import datetime

import pytest

from adlog.operators import bids, click_model, clicks
from adlog.plans.ads import learn_clicks_job, predict_clicks_job
from adlog.sources.workspace import fresh_folder
from tests.rows import blank_row, log_df

EVENT = {"iseffective": 1}


def moment(value: str) -> datetime | None:
    try:
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S") if len(value) == 19 else None
    except ValueError:
        return None


def test_clicks_find_the_latest_impression(spark):
    draw, rows = random.Random(1), []
    odd = ["", "2026-02-30 10:00:00", "2026/03/01 10:00:00", "2026-03-01 24:00:00", "2026-03-01 10:00:0", " 2026-03-01 10:00:00"]
    for _ in range(900):
        at = f"2026-03-{draw.choice([1, 29]):02d} {draw.choice([1, 2, 3]):02d}:00:{draw.randint(0, 40):02d}"
        rows.append(blank_row(
            sessionid="one" if draw.random() < 0.5 else str(draw.randint(0, 60)), requestmode=draw.choice([1, 2, 3]), iseffective=draw.choice([1, 1, 1, 2]),
            requestdate=draw.choice(odd) if draw.random() < 0.1 else at, appid=draw.choice(["a", ""]),
        ))
    rows += rows[:50]
    seen = {}
    for r in rows:
        if r["iseffective"] == 1 and r["requestmode"] == 2 and moment(r["requestdate"]):
            seen.setdefault(r["sessionid"], []).append(r["requestdate"])
    expected = []
    for r in rows:
        if r["iseffective"] == 1 and r["requestmode"] == 3:
            times = sorted(seen.get(r["sessionid"], []))
            before = bisect.bisect_right(times, r["requestdate"]) if moment(r["requestdate"]) else 0
            at = times[before - 1] if before else None
            expected.append((r["sessionid"], r["appid"], r["requestdate"], at, int((moment(r["requestdate"]) - moment(at)).total_seconds()) if at else None))
    got = [tuple(x) for x in clicks.click_attribution(log_df(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_frequencies_add_up_to_the_impressions(spark):
    draw = random.Random(2)
    rows = [blank_row(imei=draw.choice(["", *"abcdefgh"]), advertisersid=draw.choice([0, 1, 2]), requestmode=draw.choice([1, 2, 2, 3]), **EVENT) for _ in range(400)]
    got = clicks.ad_frequency(log_df(spark, rows)).collect()
    for advertiser in (0, 1, 2):
        mine = [r for r in got if r.advertisersid == advertiser]
        assert sum(r.frequency * r.users for r in mine) == sum(r["imei"] != "" and r["advertisersid"] == advertiser and r["requestmode"] == 2 for r in rows)
    assert all(0 <= r.clickers <= r.users and r.frequency > 0 for r in got)
    only_clicks = [blank_row(imei="x", requestmode=3, **EVENT)]
    assert clicks.ad_frequency(log_df(spark, only_clicks)).count() == 0


def test_prices_are_those_of_the_sorted_bids(spark):
    draw, rows = random.Random(3), []
    for _ in range(600):
        price = draw.choice([0.0, math.nan, 1.25, draw.random() * 9, float(draw.randint(1, 5))])
        rows.append(blank_row(adplatformproviderid=100_000 + draw.randint(0, 3), adspacetype=draw.choice([1, -1]), isbilling=1, isbid=1, adorderid=draw.choice([0, 7]), iswin=draw.choice([0, 1, 1]), winprice=price, **EVENT))
    rows.append(blank_row(adplatformproviderid=200_000, isbilling=1, isbid=1, adorderid=7, **EVENT))
    got = {(r.adplatformproviderid, r.adspacetype): r for r in bids.bid_landscape(log_df(spark, rows)).collect()}
    for place, r in got.items():
        mine = [x for x in rows if (x["adplatformproviderid"], x["adspacetype"]) == place and x["adorderid"]]
        won = sorted((x["winprice"] for x in mine if x["iswin"] == 1), key=lambda p: (math.isnan(p), p))
        assert (r.bids, r.won, r.win_rate) == (len(mine), len(won), len(won) / len(mine))
        for p in (10, 50, 90):
            price = won[-(-p * len(won) // 100) - 1] if won else None
            assert r[f"price_p{p}"] == price or math.isnan(price) and math.isnan(r[f"price_p{p}"])
    assert got[200_000, 0].won == 0
    assert len(got) == 9


def a_log(spark, draw, count, day):
    """Made-up ads: those of app ``good`` are clicked much more often."""
    rows = []
    for _ in range(count):
        app = draw.choice(["good", "bad", "other"])
        mode = 3 if draw.random() < (0.6 if app == "good" else 0.05) else 2
        rows.append(blank_row(appid=app, requestmode=mode, processnode=mode, requestdate=f"2026-03-{day:02d} 10:00:00", client=draw.randint(1, 2), **EVENT))
    return log_df(spark, rows)


def test_a_stored_click_model_scores_a_later_log(spark, scratch_dir):
    draw = random.Random(4)
    past, later, model = f"{scratch_dir}/past", f"{scratch_dir}/later", f"{scratch_dir}/model"
    a_log(spark, draw, 1500, 1).write.parquet(past)
    a_log(spark, draw, 600, 5).write.parquet(later)
    learn_clicks_job(spark, past, "2026-03-02", model)
    got = predict_clicks_job(spark, later, "2026-03-03", model).collect()
    assert len(got) == 600
    loss = -sum(math.log(r.probability if r.clicked else 1 - r.probability) for r in got) / len(got)
    share = spark.read.parquet(past).where("requestmode = 3").count() / 1500
    always = -sum(math.log(share if r.clicked else 1 - share) for r in got) / len(got)
    assert loss < 0.85 * always
    assert predict_clicks_job(spark, later, "2026-03-06", model).count() == 0


def test_rows_that_differ_only_in_the_outcome_get_the_same_chance(spark):
    rows = [blank_row(appid="a", requestmode=m, processnode=m, callbackdate=str(m), requestdate="2026-03-01", **EVENT) for m in (2, 3, 2)]
    ads = click_model.shown_ads(log_df(spark, rows))
    chances = {r.probability for r in click_model.predict(ads, click_model.fit(ads.limit(0))).collect()}
    assert len(chances) == 1
    assert chances.pop() == pytest.approx(0.5)


def test_a_model_is_never_overwritten(spark, small_dir):
    path = fresh_folder(spark, "click-model")
    learn_clicks_job(spark, f"{small_dir}/bid_log.parquet", "2026-03-03", path)
    with pytest.raises(Exception, match="already exists"):
        learn_clicks_job(spark, f"{small_dir}/bid_log.parquet", "2026-03-03", path)
