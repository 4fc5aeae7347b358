from __future__ import annotations

from pyspark.sql import functions as F

from adlog.functions.tag_rules import custom_device_model_tag
from adlog.operators.tags import event_tags, nest_profiles, profile_lines, tag_reach, user_tags
from tests.rows import blank_row, log_df

ALL = ["slot_type", "slot_name", "app", "channel", "os", "network", "carrier", "keyword", "province", "city", "area"]


def _apps(spark, pairs):
    return spark.createDataFrame(pairs, "appid string, appname string")


def _areas(spark, triples=()):
    return spark.createDataFrame(list(triples), "lat string, long string, area string")


def _stop(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def _tags_of(spark, row, families, compat=False, apps=(), stop=(), areas=()):
    df = event_tags(log_df(spark, [row]), _apps(spark, list(apps)), _stop(spark, list(stop)), _areas(spark, areas), families, compat)
    return sorted(r.tag for r in df.collect())


def test_slot_type_padding(spark):
    for value, tag in [(0, "LC00"), (9, "LC09"), (10, "LC10"), (123, "LC123"), (-1, "LC0-1")]:
        assert _tags_of(spark, blank_row(imei="u", adspacetype=value), ["slot_type"]) == [tag]


def test_slot_name_and_channel_and_app(spark):
    assert _tags_of(spark, blank_row(imei="u", adspacetypename="banner"), ["slot_name"]) == ["LNbanner"]
    assert _tags_of(spark, blank_row(imei="u"), ["slot_name"]) == []
    assert _tags_of(spark, blank_row(imei="u", adspacetypename=" "), ["slot_name"]) == ["LN "]
    row = blank_row(imei="u", appname="News", adplatformproviderid=7)
    assert _tags_of(spark, row, ["app", "channel"]) == ["AppNews", "CN7"]
    nameless = blank_row(imei="u", appid="a1")
    assert _tags_of(spark, nameless, ["app"], apps=[("a1", "Maps")]) == ["AppMaps"]
    assert _tags_of(spark, nameless, ["app"], apps=[("a2", "Maps")]) == ["App未知"]
    assert _tags_of(spark, nameless, ["app"], apps=[("a1", "")]) == ["App未知"]
    assert _tags_of(spark, nameless, ["app"], compat=True, apps=[("a1", "Maps")]) == ["APPMaps"]
    assert _tags_of(spark, nameless, ["app"], compat=True) == ["APP未知"]


def test_device_families(spark):
    assert _tags_of(spark, blank_row(imei="u", client=2, networkmannername="4G", ispname="电信"), ["os", "network", "carrier"]) == [
        "D00010002", "D00020002", "D00030003"]
    assert _tags_of(spark, blank_row(imei="u", client=0, networkmannername="wifi", ispname=""), ["os", "network", "carrier"]) == [
        "D00010004", "D00020005", "D00030004"]
    assert _tags_of(spark, blank_row(imei="u", networkmannername=" 4G", ispname="移动 "), ["network", "carrier"]) == [
        "D00020005", "D00030004"]


def test_keywords(spark):
    row = blank_row(imei="u", keywords="ab|abc|abc|the|eightchr|ninechars||a😀b|a😀b😀|abc ")
    got = _tags_of(spark, row, ["keyword"], stop=["the", "abc "])
    assert got == sorted(["Ka😀b", "Ka😀b😀", "Kabc", "Keightchr"])
    assert _tags_of(spark, blank_row(imei="u", keywords=""), ["keyword"]) == []


def test_regions_and_compat(spark):
    same = blank_row(imei="u", provincename="P0", cityname="P0")
    assert _tags_of(spark, same, ["province", "city"]) == ["ZCP0", "ZPP0"]
    assert _tags_of(spark, same, ["province", "city"], compat=True) == ["ZPP0"]
    empty = blank_row(imei="u")
    assert _tags_of(spark, empty, ["province", "city"]) == []
    assert _tags_of(spark, empty, ["province", "city"], compat=True) == ["ZP"]


def test_area_and_cross_family_dedup(spark):
    row = blank_row(imei="u", lat="39.9", long="116.4", keywords="abc|the")
    areas = [("39.9", "116.4", "Kabc"), ("39.9", "116.40", "other")]
    assert _tags_of(spark, row, ["area", "keyword"], areas=areas) == ["Kabc", "Kthe"]
    assert _tags_of(spark, row, ["area", "keyword"], stop=["abc", "the"], areas=areas) == ["Kabc"]
    assert _tags_of(spark, blank_row(imei="u", lat="39.90", long="116.4"), ["area"], areas=areas) == []


def test_weights_and_users(spark):
    rows = [
        blank_row(imei="u1", networkmannername="WIFI"),
        blank_row(imei="u1", networkmannername="WIFI"),
        blank_row(imei="u1", networkmannername="4G"),
        blank_row(imei="i2", mac="m"),
        blank_row(mac="m"),
        blank_row(),
    ]
    weights = user_tags(event_tags(log_df(spark, rows), families=["network"]))
    got = {(r.user_key, r.tag): r.weight for r in weights.collect()}
    assert got == {("IM:U1", "D00020001"): 2, ("IM:U1", "D00020002"): 1, ("IM:I2", "D00020005"): 1, ("MAC:M", "D00020005"): 1}
    nested = {r.user_key: dict(r.tags) for r in nest_profiles(weights).collect()}
    assert nested["IM:U1"] == {"D00020001": 2, "D00020002": 1}
    lines = {r.user_key: r.line for r in profile_lines(weights).collect()}
    assert lines["IM:U1"] == "(IM:U1,List((D00020001,2), (D00020002,1)))"
    reach = {r.tag: (r.users, r.events) for r in tag_reach(weights).collect()}
    assert reach == {"D00020001": (1, 2), "D00020002": (1, 1), "D00020005": (2, 2)}


def test_custom_family_leaves_others_unchanged(spark):
    rows = [blank_row(imei="u", device="Nova", client=1), blank_row(imei="u", device="", client=2), blank_row(imei="v", device="X")]
    log = log_df(spark, rows)
    base = {(r.user_key, r.tag, r.weight) for r in user_tags(event_tags(log, families=["os"])).collect()}
    more = {(r.user_key, r.tag, r.weight) for r in user_tags(event_tags(log, families=["os"], extra={"model": custom_device_model_tag()})).collect()}
    assert more - base == {("IM:U", "DVNova", 1), ("IM:V", "DVX", 1)}
    assert base <= more


def test_null_app_id_reads_as_empty(spark):
    # A dictionary line ':Blank' names the empty app id; a NULL id reads as ''.
    row = blank_row(imei="x", appid=None, appname="")
    assert _tags_of(spark, row, ["app"], apps=[("", "Blank")]) == ["AppBlank"]


def test_null_numbers_read_as_zero(spark):
    row = blank_row(imei="x")
    df = log_df(spark, [row]).withColumn("adspacetype", F.lit(None).cast("int")).withColumn(
        "adplatformproviderid", F.lit(None).cast("int")
    )
    got = sorted(r.tag for r in event_tags(df, families=["slot_type", "channel"]).collect())
    assert got == ["CN0", "LC00"]
