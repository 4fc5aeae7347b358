"""The ad funnel's eleven metrics under three rule sets.

Each rule set maps a metric to a row predicate (counts) or to a predicate and a
price column (sums, priced per thousand). ``standard`` is the intended funnel;
``sql_rules`` repeats the cost in the spend column; ``branch_rules`` reproduces a
first-match branch chain whose predicates overlap differently. The rule sets
are plain data; :func:`metric_columns` turns one into aggregate expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_METRICS = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "bids",
    "wins",
    "impressions",
    "clicks",
    "media_impressions",
    "media_clicks",
]
SUM_METRICS = ["spend", "cost"]
METRICS = COUNT_METRICS + SUM_METRICS

# Prices are per thousand impressions.
PRICE_UNIT = 1000.0

# Building blocks, as SQL predicates over the typed log.
BILLED = "iseffective = 1 AND isbilling = 1"
BID = "isbid = 1 AND adorderid <> 0"
PROVIDER = "adplatformproviderid >= 100000"
PAID = f"{PROVIDER} AND {BILLED} AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000"

_STANDARD_COUNTS = {
    "raw_requests": "requestmode = 1 AND processnode >= 1",
    "valid_requests": "requestmode = 1 AND processnode >= 2",
    "ad_requests": "requestmode = 1 AND processnode >= 3",
    "bids": f"{PROVIDER} AND {BILLED} AND {BID}",
    "wins": f"{PROVIDER} AND {BILLED} AND iswin = 1",
    "impressions": "requestmode = 2 AND iseffective = 1",
    "clicks": "requestmode = 3 AND iseffective = 1",
    "media_impressions": f"requestmode = 2 AND {BILLED}",
    "media_clicks": f"requestmode = 3 AND {BILLED}",
}

RULES: dict[str, dict[str, tuple[str, str | None]]] = {
    "standard": {
        **{m: (p, None) for m, p in _STANDARD_COUNTS.items()},
        "spend": (PAID, "winprice"),
        "cost": (PAID, "adpayment"),
    },
    "sql_rules": {
        **{m: (p, None) for m, p in _STANDARD_COUNTS.items()},
        "spend": (PAID, "adpayment"),
        "cost": (PAID, "adpayment"),
    },
    "branch_rules": {
        "raw_requests": ("requestmode = 1 AND processnode >= 1", None),
        "valid_requests": ("false", None),
        "ad_requests": ("false", None),
        "bids": (f"{BILLED} AND (({BID}) OR iswin = 1)", None),
        "wins": (f"{BILLED} AND iswin = 1 AND NOT ({BID})", None),
        "impressions": ("requestmode IN (2, 3) AND iseffective = 1", None),
        "clicks": ("requestmode = 3 AND iseffective = 1", None),
        "media_impressions": (f"requestmode IN (2, 3) AND {BILLED}", None),
        "media_clicks": (f"requestmode = 3 AND {BILLED}", None),
        "spend": (f"{BILLED} AND iswin = 1", "winprice"),
        "cost": (f"{BILLED} AND iswin = 1", "adpayment"),
    },
}

REQUEST_METRICS = ["raw_requests", "valid_requests", "ad_requests"]

# The columns the funnel reads; everything else is pruned from the scan.
FUNNEL_INPUT_COLUMNS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adplatformproviderid",
    "adorderid",
    "adcreativeid",
    "winprice",
    "adpayment",
]


_INPUT_NAME = re.compile(r"\b(" + "|".join(FUNNEL_INPUT_COLUMNS) + r")\b")


def _nulls_as_zero(predicate: str) -> str:
    """The predicate with each input column read as 0 when NULL, as ingest stores it.

    Without this a NULL would spread: ``NOT (isbid = 1 AND adorderid <> 0)`` is
    NULL, not true, for a NULL ``adorderid``.
    """
    return _INPUT_NAME.sub(lambda m: f"coalesce({m.group(1)}, 0)", predicate)


def condition(metric: str, rules: str = "standard") -> Column:
    """Whether a row counts for ``metric``; a NULL input reads as 0."""
    return F.expr(_nulls_as_zero(RULES[rules][metric][0]))


def metric_columns(rules: str = "standard", metrics: list[str] | None = None) -> list[Column]:
    """Aggregate expressions for the chosen metrics, each aliased by its name.

    Counts are ``bigint``; sums add the raw prices and divide once, which keeps
    the result independent of row order up to floating-point rounding. A NULL
    input reads as 0.
    """
    table = RULES[rules]
    out = []
    for name in metrics or METRICS:
        predicate, price = table[name]
        cond = F.expr(_nulls_as_zero(predicate))
        if price is None:
            out.append(F.count_if(cond).cast("bigint").alias(name))
        else:
            amount = F.coalesce(F.col(price), F.lit(0.0))
            total = F.sum(F.when(cond, amount).otherwise(F.lit(0.0)))
            out.append((F.coalesce(total, F.lit(0.0)) / F.lit(PRICE_UNIT)).alias(name))
    return out


def merge_columns(metrics: list[str] | None = None) -> list[Column]:
    """Aggregates that add metric columns of several reports element by element."""
    out = []
    for name in metrics or METRICS:
        if name in COUNT_METRICS:
            out.append(F.sum(name).cast("bigint").alias(name))
        else:
            out.append(F.coalesce(F.sum(name), F.lit(0.0)).alias(name))
    return out
