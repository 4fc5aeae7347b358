"""Identity, business-area and tag-profile jobs, one function per job."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlog.functions import identity as ids
from adlog.functions.tag_rules import custom_device_model_tag
from adlog.operators import geo
from adlog.operators.clicks import clicked
from adlog.operators.geocode import recorded_responses, request_responses
from adlog.operators import identity as ident
from adlog.operators import tags
from adlog.operators.linking import linked_devices as link_devices
from adlog.operators.lookalikes import lookalikes
from adlog.operators.segments import assign_segments, find_segments
from adlog.plans import tables
from adlog.sources.dictionary import read_apps, read_apps_text
from adlog.sources.log import ingest, read_log
from adlog.sources.side import read_geo_responses, read_stopwords, read_stopwords_text
from adlog.sources.sinks import write_text
from adlog.sources.workspace import check_absent, checkpoint, exists, fresh_folder

# Identity ------------------------------------------------------------------


def device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's prefixed device ids in priority order."""
    log = tables.log(spark, data_dir)
    return log.select("sessionid", "requestdate", ids.device_ids().alias("device_ids"))


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user, a user being the first device id of an event."""
    return ident.user_event_counts(tables.log(spark, data_dir))


def user_event_counts_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user with the original ``IMS:`` prefix for hashed Android ids."""
    return ident.user_event_counts(tables.log(spark, data_dir), compat=True)


def anonymous_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user, events without any device id kept under a stable row-derived key."""
    return ident.anonymous_user_counts(tables.log(spark, data_dir))


def linked_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id with the person (connected group of co-occurring ids) it belongs to."""
    return link_devices(tables.log(spark, data_dir))


# Business areas --------------------------------------------------------------


def areas_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business area per coordinate pair, parsed from the saved geocoder responses."""
    return tables.areas(spark, data_dir)


def area_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's coordinate pairs with their event counts and business area."""
    return geo.area_enrichment(tables.log(spark, data_dir), tables.areas(spark, data_dir))


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate pairs of the log never sent to the geocoder, to request next."""
    return geo.unresolved_locations(tables.log(spark, data_dir), tables.responses(spark, data_dir))


def ask_locations_job(
    spark: SparkSession,
    log_path: str,
    responses_path: str,
    ask: Callable[[DataFrame], DataFrame],
    answers_path: str | None = None,
    batches: int = 8,
) -> DataFrame:
    """Asks for every coordinate pair of the log that has no stored response, and stores the answers.

    ``ask`` turns ``(lat, long, location)`` into ``(lat, long, body, error)``, with an error where there
    is no answer. Answers are appended at ``answers_path`` (the response table itself by default) after each
    batch. A run that was stopped goes on from there: it asks neither for pairs of the finished
    batches nor for those at ``responses_path``, but again for pairs without an answer. Returns all requests made.
    """
    answers_path = answers_path or responses_path
    responses = read_geo_responses(spark, responses_path)
    if answers_path != responses_path and exists(spark, answers_path):
        responses = responses.unionByName(read_geo_responses(spark, answers_path))
    todo = checkpoint(geo.unresolved_locations(read_log(spark, log_path), responses))
    batch = F.pmod(F.xxhash64("location"), F.lit(batches))
    made = []
    for turn in range(batches):
        # Stored before the answers are appended, so that a repeated write asks nothing twice.
        asked = checkpoint(ask(todo.where(batch == turn)))
        asked.where("error IS NULL").select("lat", "long", "body").write.mode("append").parquet(answers_path)
        made.append(asked)
    return reduce(DataFrame.unionByName, made)


def geocode_locations_job(
    spark: SparkSession, log_path: str, responses_path: str, fetch: Callable[[str], str], slices: int = 8
) -> DataFrame:
    """Asks ``fetch``, a client of the geocoding service, for every pair of the log not yet in the response table.

    See :func:`ask_locations_job`; at most ``slices`` requests run at once.
    """
    return ask_locations_job(spark, log_path, responses_path, lambda pairs: request_responses(pairs, fetch, slices))


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's new coordinate pairs with the service's recorded answers, which are stored, and their business areas.

    ``answered`` is false for pairs that stay open, to be asked for again.
    """
    recorded = spark.read.parquet(tables.table_path(data_dir, tables.GEO_SERVICE))
    asked = ask_locations_job(
        spark,
        tables.table_path(data_dir, tables.LOG),
        tables.table_path(data_dir, tables.GEO_RESPONSES),
        lambda pairs: recorded_responses(pairs, recorded),
        fresh_folder(spark, "geo-answers"),
        batches=2,
    )
    found = asked.join(geo.areas_from_responses(asked), ["lat", "long"], "left")
    return found.select("lat", "long", F.col("error").isNull().alias("answered"), "area")


# Tags ------------------------------------------------------------------------


def _tags(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return tags.event_tags(
        tables.log(spark, data_dir),
        apps=tables.apps(spark, data_dir),
        stopwords=tables.stopwords(spark, data_dir),
        areas=tables.areas(spark, data_dir),
        **kwargs,
    )


def user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted tag profile of every user, all eleven families."""
    return tags.user_tags(_tags(spark, data_dir))


def user_tags_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tag profiles with the original prefix choices kept."""
    return tags.user_tags(_tags(spark, data_dir, compat=True))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with a map from tag to weight."""
    return tags.nest_profiles(user_tags(spark, data_dir))


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and events per tag."""
    return tags.tag_reach(user_tags(spark, data_dir))


def tag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per tag, from hashed user keys."""
    return tags.approx_tag_reach(_tags(spark, data_dir))


def linked_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag profiles per linked person instead of per first device id."""
    return tags.linked_user_tags(user_tags(spark, data_dir), linked_devices(spark, data_dir))


def lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user who never clicked, scored by how strongly their tags go with clicking."""
    clickers = ident.with_user_key(tables.log(spark, data_dir).where(clicked())).select("user_key").distinct()
    return lookalikes(user_tags(spark, data_dir), clickers)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users in up to ten segments with similar tags, whose centres are stored."""
    return find_segments(user_tags(spark, data_dir), fresh_folder(spark, "segment-centres"))


def assign_segments_job(spark: SparkSession, data_dir: str, centres_path: str) -> DataFrame:
    """The segments of a later log's users, by the centres that an earlier run stored."""
    return assign_segments(user_tags(spark, data_dir), centres_path)


def family_tags(family: str):
    """A job computing the per-user weights of one tag family."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return tags.user_tags(_tags(spark, data_dir, families=[family]))

    job.__name__ = f"tags_{family}"
    job.__doc__ = f"Per-user weights of the {family} tag family."
    return job


tags_slot_type = family_tags("slot_type")
tags_slot_name = family_tags("slot_name")
tags_app = family_tags("app")
tags_channel = family_tags("channel")
tags_os = family_tags("os")
tags_network = family_tags("network")
tags_carrier = family_tags("carrier")
tags_keyword = family_tags("keyword")
tags_province = family_tags("province")
tags_city = family_tags("city")
tags_area = family_tags("area")


def tags_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user weights of a caller-defined family, here the device model (``DV`` + device)."""
    return tags.user_tags(
        _tags(spark, data_dir, families=[], extra={"device_model": custom_device_model_tag()})
    )


def _profile_report(
    spark: SparkSession, log: DataFrame, apps: DataFrame, stopwords: DataFrame, responses_path: str, out_path: str
) -> DataFrame:
    """Writes one text line per user; the lines are stored once, and both written and returned from there."""
    areas = geo.areas_from_responses(read_geo_responses(spark, responses_path))
    event = tags.event_tags(log, apps=apps, stopwords=stopwords, areas=areas)
    lines = checkpoint(tags.profile_lines(tags.user_tags(event)))
    write_text(lines, out_path, "line", mode="errorifexists")
    return lines


def tag_report_job(
    spark: SparkSession,
    log_path: str,
    dictionary_path: str,
    stopwords_path: str,
    responses_path: str,
    out_path: str,
) -> DataFrame:
    """The full profile job: one ``(user,List((tag,weight), ...))`` text line per user at ``out_path``.

    Fails at once if ``out_path`` exists. The log may name its coordinate column ``long`` or ``longitude``.
    """
    check_absent(spark, out_path)
    return _profile_report(
        spark, read_log(spark, log_path), read_apps(spark, dictionary_path), read_stopwords(spark, stopwords_path), responses_path, out_path
    )


def profiles_from_text_files_job(
    spark: SparkSession,
    log_path: str,
    dictionary_path: str,
    stopwords_path: str,
    responses_path: str,
    out_path: str,
    table_path: str | None = None,
) -> DataFrame:
    """The profile job from plain text files: raw log lines, dictionary lines and stop words.

    The typed log is stored as a table at ``table_path`` (a new folder by default) and read from there.
    Fails at once if one of the two outputs exists. The saved geocoder responses are a table.
    """
    table_path = table_path or fresh_folder(spark, "typed-log")
    for path in (out_path, table_path):
        check_absent(spark, path)
    ingest(spark, log_path, table_path, src_format="text")
    apps, stopwords = read_apps_text(spark, dictionary_path), read_stopwords_text(spark, stopwords_path)
    return _profile_report(spark, read_log(spark, table_path), apps, stopwords, responses_path, out_path)


def tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full profile job: tags every identifiable event and writes one text line per user."""
    return tag_report_job(
        spark,
        tables.table_path(data_dir, tables.LOG),
        tables.table_path(data_dir, tables.APP_LINES),
        tables.table_path(data_dir, tables.STOP_WORDS),
        tables.table_path(data_dir, tables.GEO_RESPONSES),
        fresh_folder(spark, "tag-report"),
    )
