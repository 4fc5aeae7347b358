"""How often bids win, and at what prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlog.functions.funnel_rules import condition

PERCENTS = (10, 50, 90)
PLACE = ["adplatformproviderid", "adspacetype"]


def bid_landscape(log: DataFrame, by: list[str] | None = None, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Per ad platform and slot type: ``bids``, ``won``, ``win_rate`` and ``price_p10``, ``price_p50``, ``price_p90``.

    A price is one that was paid: the lowest that so many per cent of the won bids don't exceed. NaN is
    the highest price, and without a won bid prices are NULL. Bids are first counted per price, so a group is
    as large as its number of different prices, not of bids.
    """
    by = by or PLACE
    won_at = F.when(F.coalesce("iswin", F.lit(0)) == 1, F.coalesce("winprice", F.lit(0.0)))
    counts = log.where(condition("bids")).groupBy(*(F.coalesce(x, F.lit(0)).alias(x) for x in by), won_at.alias("price")).agg(F.count(F.lit(1)).alias("n"))
    group, won = Window.partitionBy(*by), F.when(F.col("price").isNotNull(), F.col("n"))
    up_to = group.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"up_to": F.sum(won).over(up_to), "all_won": F.sum(won).over(group)})
    prices = [F.min(F.when(100 * F.col("up_to") >= p * F.col("all_won"), F.col("price"))).alias(f"price_p{p}") for p in percents]
    sums = ranked.groupBy(*by).agg(F.sum("n").alias("bids"), F.coalesce(F.sum(won), F.lit(0)).alias("won"), *prices)
    return sums.select(*by, "bids", "won", (F.col("won") / F.col("bids")).alias("win_rate"), *(f"price_p{p}" for p in percents))
