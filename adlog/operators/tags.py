"""User tag profiles: how many of each user's events carry each tag.

An event's tags are the set union of the chosen families (see
:mod:`adlog.functions.tag_rules`), so a tag produced twice by one event counts
once. The plan reads the log once:

1. keep identifiable events and compute the user key;
2. join the app dictionary (for nameless apps) and the business areas, both
   side tables far smaller than the log;
3. build one array per event holding the distinct tags of the single-tag
   families followed by the keyword tags that none of them produced, with
   built-in array functions only (no per-element lambdas);
4. explode it with positions (a position past the other families' tags marks
   a keyword tag), keep keyword tags of 3 to 8 UTF-16 units, drop those whose
   word is a stop word with an anti join, and count per ``(user_key, tag)``;
   Spark pre-aggregates that count per task, so a heavy user or a hot tag never
   travels as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlog.functions import tag_rules
from adlog.functions.tag_rules import DICTIONARY_NAME, FAMILIES, keyword_length_ok, keyword_piece_tags
from adlog.functions.text import text
from adlog.operators.geo import with_area
from adlog.operators.identity import with_user_key


def event_tags(
    log: DataFrame,
    apps: DataFrame | None = None,
    stopwords: DataFrame | None = None,
    areas: DataFrame | None = None,
    families: list[str] | None = None,
    compat: bool = False,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """``(user_key, tag)``, one row per identifiable event and distinct tag of it.

    ``families`` selects from :data:`~adlog.functions.tag_rules.FAMILIES`
    (all by default). ``extra`` adds caller-defined families: each value is a
    ``string`` Column (NULL for no tag) or an ``array<string>`` Column.
    ``apps`` is needed for the app family, ``areas`` for the area family and
    ``stopwords`` (optional) for the keyword family.
    """
    families = FAMILIES if families is None else families
    keyed = with_user_key(log, compat)
    if "app" in families:
        if apps is None:
            raise ValueError("the app family needs the app dictionary")
        # A NULL app id reads as '', which a ':name' dictionary line can name.
        dictionary = apps.select(
            F.col("appid").alias("dictionary_appid"), F.col("appname").alias(DICTIONARY_NAME)
        )
        keyed = keyed.join(dictionary, text("appid") == F.col("dictionary_appid"), "left").drop(
            "dictionary_appid"
        )
    if "area" in families:
        if areas is None:
            raise ValueError("the area family needs an area table")
        keyed = with_area(keyed, areas)

    builders = tag_rules.single_tag_families(compat)
    other = F.array(*[builders[f]() for f in families if f in builders])
    for col in (extra or {}).values():
        other = F.concat(other, col if _is_array(keyed, col) else F.array(col))
    # One array per event: first the distinct non-NULL tags of the single-tag
    # families, then every keyword piece as a ``K`` tag. array_distinct
    # keeps first occurrences in order, so a keyword tag that another family
    # already produced is dropped as a keyword and a tag's position tells
    # whether it is a keyword tag. The arrays are built in their own projection:
    # a generator's input gets no common-subexpression elimination.
    distinct_other = F.array_except(other, F.array(F.lit(None).cast("string")))
    staged = keyed.select(
        "user_key",
        *(["keywords"] if "keyword" in families else []),
        distinct_other.alias("other"),
    )
    if "keyword" in families:
        every = F.array_distinct(F.concat(F.col("other"), keyword_piece_tags()))
    else:
        every = F.col("other")
    staged = staged.select("user_key", F.size("other").alias("n_other"), every.alias("tags"))
    exploded = staged.select("user_key", "n_other", F.posexplode("tags").alias("pos", "tag"))
    is_keyword = F.col("pos") >= F.col("n_other")
    word = F.substring(F.col("tag"), 2, 1 << 30)
    exploded = exploded.where(~is_keyword | keyword_length_ok(word)).select(
        "user_key",
        "tag",
        is_keyword.alias("is_keyword"),
        F.when(is_keyword, word).otherwise(F.col("tag")).alias("probe"),
    )
    if "keyword" in families and stopwords is not None:
        # Only keyword tags are matched against the stop words. Other rows
        # probe with their own tag (the extra condition keeps them) instead of
        # a NULL, so that if the word list is too large to broadcast they
        # spread over the shuffle by tag rather than all landing on the one
        # partition NULL hashes to.
        stop = stopwords.select(F.col("word").alias("stop_word"))
        exploded = exploded.join(
            stop, (F.col("probe") == F.col("stop_word")) & F.col("is_keyword"), "left_anti"
        )
    return exploded.select("user_key", "tag")


def _is_array(df: DataFrame, col: Column) -> bool:
    return df.select(col.alias("probe")).schema["probe"].dataType.typeName() == "array"


def user_tags(tags: DataFrame) -> DataFrame:
    """``(user_key, tag, weight)`` from :func:`event_tags` rows."""
    return tags.groupBy("user_key", "tag").agg(F.count(F.lit(1)).alias("weight"))


def nest_profiles(weights: DataFrame) -> DataFrame:
    """``(user_key, tags)``: one row per user with a ``map<string,bigint>`` of tag weights."""
    return weights.groupBy("user_key").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", F.col("weight").cast("bigint")))).alias("tags")
    )


def profile_lines(weights: DataFrame) -> DataFrame:
    """``(user_key, line)`` with line = ``(user,List((tag,weight), ...))``, tags in code-point order."""
    nested = weights.groupBy("user_key").agg(
        F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("pairs")
    )
    body = F.array_join(
        F.transform(
            "pairs",
            lambda p: F.concat(F.lit("("), p["tag"], F.lit(","), p["weight"].cast("string"), F.lit(")")),
        ),
        ", ",
    )
    return nested.select(
        "user_key", F.concat(F.lit("("), F.col("user_key"), F.lit(",List("), body, F.lit("))")).alias("line")
    )


def tag_reach(weights: DataFrame) -> DataFrame:
    """``(tag, users, events)`` per tag from :func:`user_tags` rows."""
    return weights.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("bigint").alias("events")
    )


def approx_tag_reach(tags: DataFrame) -> DataFrame:
    """``(tag, users)`` per tag straight from :func:`event_tags` rows, users estimated.

    Users are counted as distinct 64-bit hashes of the user key, so the
    shuffle carries ``(tag, long)`` pairs instead of user-key strings and no
    weights are built. Two different users share a hash with probability
    about ``n^2 / 2^65`` over all ``n`` users, so the count is exact but for
    rare collisions, each of which lowers one tag's count by one. A
    per-tag HyperLogLog sketch would be smaller only for a handful of tags:
    with keyword tags in the millions, every task would carry one
    fixed-size sketch per tag it saw.
    """
    hashed = tags.select("tag", F.xxhash64("user_key").alias("user_hash"))
    return hashed.groupBy("tag").agg(F.count_distinct("user_hash").cast("bigint").alias("users"))


def linked_user_tags(weights: DataFrame, links: DataFrame) -> DataFrame:
    """``(person_key, tag, weight)``: user weights re-attributed to linked persons and added up.

    Weights are aggregated per user first, so only one row per (user, tag)
    crosses the join with the link table.
    """
    mapping = links.select(F.col("device_id").alias("user_key"), "person_key")
    return (
        weights.join(mapping, "user_key")
        .groupBy("person_key", "tag")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )
