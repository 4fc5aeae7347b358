"""The fixed, positional layout of the ad event log.

A raw log line carries 85 comma-separated fields in the order below; the typed
table has one column per field, with the same names and order. The field list
is kept as plain text, one ``name type`` pair per position, so that the raw
parser, the Parquet reader and the reports all derive from one source.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log fields in position order (position 0 first): name and type.
LOG_FIELD_TEXT = """
sessionid string
advertisersid int
adorderid int
adcreativeid int
adplatformproviderid int
sdkversion string
adplatformkey string
putinmodeltype int
requestmode int
adprice double
adppprice double
requestdate string
ip string
appid string
appname string
uuid string
device string
client int
osversion string
density string
pw int
ph int
long string
lat string
provincename string
cityname string
ispid int
ispname string
networkmannerid int
networkmannername string
iseffective int
isbilling int
adspacetype int
adspacetypename string
devicetype int
processnode int
apptype int
district string
paymode int
isbid int
bidprice double
winprice double
iswin int
cur string
rate double
cnywinprice double
imei string
mac string
idfa string
openudid string
androidid string
rtbprovince string
rtbcity string
rtbdistrict string
rtbstreet string
storeurl string
realip string
isqualityapp int
bidfloor double
aw int
ah int
imeimd5 string
macmd5 string
idfamd5 string
openudidmd5 string
androididmd5 string
imeisha1 string
macsha1 string
idfasha1 string
openudidsha1 string
androididsha1 string
uuidunknow string
userid string
iptype int
initbidprice double
adpayment double
agentrate double
lomarkrate double
adxrate double
title string
keywords string
tagid string
callbackdate string
channelid string
mediatype int
"""

LOG_FIELDS: list[tuple[str, str]] = [
    (name, kind)
    for name, kind in (line.split() for line in LOG_FIELD_TEXT.strip().splitlines())
]

N_LOG_FIELDS = len(LOG_FIELDS)

# Position 22 is written as ``longitude`` by one of the loaders; ``long`` is canonical.
LONGITUDE_ALIAS = "longitude"
LONGITUDE = "long"

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS]
)

LOG_COLUMNS = [name for name, _ in LOG_FIELDS]


def log_schema(longitude_name: str = LONGITUDE) -> T.StructType:
    """The log schema, with position 22 under the given name."""
    if longitude_name == LONGITUDE:
        return LOG_SCHEMA
    return T.StructType(
        [
            T.StructField(longitude_name if f.name == LONGITUDE else f.name, f.dataType, True)
            for f in LOG_SCHEMA.fields
        ]
    )
