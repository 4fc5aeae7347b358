"""Tag families of the user profile job.

Every family turns an event row into at most one tag (a ``string`` Column that
is NULL when the row produces none), except keywords, which give an array. Tag
codes are plain data below. ``compat`` keeps three literal prefix choices of
the original profile job: dictionary-filled app names take ``APP``, cities
share the province prefix ``ZP``, and empty province and city names still give
a bare ``ZP`` tag.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlog.functions.text import non_empty, text

# Operating-system tags by client code; any other code gets OS_OTHER.
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"

# Network-type tags by exact network name (case-sensitive, untrimmed).
NETWORK_TAGS = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"

# Carrier tags by exact carrier name: China Mobile, China Unicom, China Telecom.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

# The app name used when neither the log nor the dictionary has one ("unknown").
UNKNOWN_APP = "未知"

# Keyword pieces are kept when their UTF-16 length lies in this range.
KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8
KEYWORD_SEPARATOR = r"\|"

# Column holding the dictionary's name for the row's app id (joined in first).
DICTIONARY_NAME = "dictionary_appname"
# Column holding the business area of the row's coordinates (joined in first).
AREA = "area"

FAMILIES = [
    "slot_type",
    "slot_name",
    "app",
    "channel",
    "os",
    "network",
    "carrier",
    "keyword",
    "province",
    "city",
    "area",
]


def _lookup(value: Column, table: dict, other: str) -> Column:
    expr = None
    for key, tag in table.items():
        expr = (F.when if expr is None else expr.when)(value == F.lit(key), F.lit(tag))
    return expr.otherwise(F.lit(other))


def slot_type_tag() -> Column:
    """``LC`` + slot type, with a 0 pad below 10: 0 → LC00, 123 → LC123, -1 → LC0-1; NULL reads as 0."""
    v = F.coalesce(F.col("adspacetype"), F.lit(0))
    s = v.cast("string")
    return F.when(v > 9, F.concat(F.lit("LC"), s)).otherwise(F.concat(F.lit("LC0"), s))


def slot_name_tag() -> Column:
    return F.when(non_empty("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))


def app_tag(compat: bool = False) -> Column:
    """``App`` + the row's app name; a nameless row takes the dictionary's name."""
    filled_prefix = "APP" if compat else "App"
    return (
        F.when(non_empty("appname"), F.concat(F.lit("App"), F.col("appname")))
        .when(non_empty(DICTIONARY_NAME), F.concat(F.lit(filled_prefix), F.col(DICTIONARY_NAME)))
        .otherwise(F.lit(filled_prefix + UNKNOWN_APP))
    )


def channel_tag() -> Column:
    return F.concat(F.lit("CN"), F.coalesce(F.col("adplatformproviderid"), F.lit(0)).cast("string"))


def os_tag() -> Column:
    return _lookup(F.col("client"), OS_TAGS, OS_OTHER)


def network_tag() -> Column:
    return _lookup(text("networkmannername"), NETWORK_TAGS, NETWORK_OTHER)


def carrier_tag() -> Column:
    return _lookup(text("ispname"), CARRIER_TAGS, CARRIER_OTHER)


def province_tag(compat: bool = False) -> Column:
    if compat:
        return F.concat(F.lit("ZP"), text("provincename"))
    return F.when(non_empty("provincename"), F.concat(F.lit("ZP"), F.col("provincename")))


def city_tag(compat: bool = False) -> Column:
    if compat:
        return F.concat(F.lit("ZP"), text("cityname"))
    return F.when(non_empty("cityname"), F.concat(F.lit("ZC"), F.col("cityname")))


def area_tag() -> Column:
    return F.when(non_empty(AREA), F.col(AREA))


def keyword_piece_tags() -> Column:
    """Every ``|``-separated piece of ``keywords`` as a ``K`` tag, in order, untrimmed.

    The prefix is put in front of all pieces at once by rewriting each
    separator, so no per-element function runs. Repeats, empty pieces and
    pieces of any length are still in; see :func:`keyword_length_ok`.
    """
    prefixed = F.concat(F.lit("K"), F.replace(text("keywords"), F.lit("|"), F.lit("|K")))
    return F.split(prefixed, KEYWORD_SEPARATOR, -1)


def keyword_length_ok(word: Column) -> Column:
    """True for a keyword piece of 3 to 8 UTF-16 units.

    With ``b`` the UTF-16 byte count (twice the length), ``lo <= b/2 <= hi``
    is ``|b - (lo + hi)| <= hi - lo``: one comparison, so the piece is encoded
    once rather than once per bound.
    """
    units_bytes = F.octet_length(F.encode(word, "UTF-16BE"))
    centre, spread = KEYWORD_MIN_LENGTH + KEYWORD_MAX_LENGTH, KEYWORD_MAX_LENGTH - KEYWORD_MIN_LENGTH
    return F.abs(units_bytes - F.lit(centre)) <= F.lit(spread)


def custom_device_model_tag() -> Column:
    """An example extra family: ``DV`` + the device model when present."""
    return F.when(non_empty("device"), F.concat(F.lit("DV"), F.col("device")))


def single_tag_families(compat: bool = False) -> dict[str, Callable[[], Column]]:
    """Every family that yields at most one tag per row, by name."""
    return {
        "slot_type": slot_type_tag,
        "slot_name": slot_name_tag,
        "app": lambda: app_tag(compat),
        "channel": channel_tag,
        "os": os_tag,
        "network": network_tag,
        "carrier": carrier_tag,
        "province": lambda: province_tag(compat),
        "city": lambda: city_tag(compat),
        "area": area_tag,
    }
