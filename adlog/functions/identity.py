"""Device identities of an event and the user key derived from them.

An event may carry up to fifteen device ids: five kinds (imei, idfa, mac,
androidid, openudid), each raw and as md5 and sha1 hex. Each non-empty id is
written as a kind prefix plus the upper-cased value, in a fixed priority order;
the first one is the event's user key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device-id columns in priority order, with the prefix each value gets.
DEVICE_ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM:"),
    ("imeimd5", "IMD:"),
    ("imeisha1", "IMS:"),
    ("idfa", "ID:"),
    ("idfamd5", "IDM:"),
    ("idfasha1", "IDS:"),
    ("mac", "MAC:"),
    ("macmd5", "MACM:"),
    ("macsha1", "MACS:"),
    ("androidid", "AD:"),
    ("androididmd5", "ADM:"),
    ("androididsha1", "ADS:"),
    ("openudid", "OP:"),
    ("openudidmd5", "OPM:"),
    ("openudidsha1", "OPS:"),
]

DEVICE_ID_COLUMNS = [name for name, _ in DEVICE_ID_PREFIXES]

# The compatibility mode keeps a known prefix clash: hashed Android ids share
# the imei-sha1 prefix, so such devices can merge with imei-keyed users.
COMPAT_PREFIX_OVERRIDES = {"androididsha1": "IMS:"}

ANONYMOUS_PREFIX = "ANON:"


def _prefixes(compat: bool) -> list[tuple[str, str]]:
    if not compat:
        return DEVICE_ID_PREFIXES
    return [(name, COMPAT_PREFIX_OVERRIDES.get(name, prefix)) for name, prefix in DEVICE_ID_PREFIXES]


def _tagged_ids(compat: bool) -> list[Column]:
    # NULL and '' are empty; a blank value is not, and values are not trimmed.
    return [
        F.when(F.col(name) != F.lit(""), F.concat(F.lit(prefix), F.upper(F.col(name))))
        for name, prefix in _prefixes(compat)
    ]


def device_ids(compat: bool = False) -> Column:
    """``array<string>`` of the event's prefixed ids in priority order (may be empty)."""
    return F.filter(F.array(*_tagged_ids(compat)), lambda x: x.isNotNull())


def user_key(compat: bool = False) -> Column:
    """The first prefixed device id of the event, NULL when it has none."""
    return F.coalesce(*_tagged_ids(compat))


def identifiable() -> Column:
    """True when any of the fifteen device ids is non-empty.

    Built from plain comparisons on the bare columns so that the Parquet scan
    can skip row groups that hold no identifiable event.
    """
    cond = None
    for name in DEVICE_ID_COLUMNS:
        c = F.col(name).isNotNull() & (F.col(name) != F.lit(""))
        cond = c if cond is None else (cond | c)
    return cond


def row_digest(columns: list[str]) -> Column:
    """A SHA-256 of the row's values: equal rows share it, different ones (NULL and '' included) don't."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def row_key(columns: list[str]) -> Column:
    """A stable key that depends only on the row's values.

    Equal rows get equal keys and different rows (NULL and '' included, since
    JSON omits NULL fields) get different ones, on every run and every task
    retry, unlike a random or position-based id.
    """
    return F.concat(F.lit(ANONYMOUS_PREFIX), row_digest(columns))
