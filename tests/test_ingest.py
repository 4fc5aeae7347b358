from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlog.functions.numbers import clean_double, clean_int
from adlog.functions.schema import LOG_COLUMNS, N_LOG_FIELDS
from adlog.sources.log import ingest, parse_log, read_log, short_lines, split_fields
from tests.rows import blank_row, raw_line

# Text, expected integer, expected double (None: NaN).
NUMBER_CASES = [
    ("12", 12, 12.0),
    ("+7", 7, 7.0),
    ("-3", -3, -3.0),
    ("007", 7, 7.0),
    ("", 0, 0.0),
    ("abc", 0, 0.0),
    (" 12", 0, 12.0),
    ("12 ", 0, 12.0),
    ("1.5", 0, 1.5),
    ("1e3", 0, 1000.0),
    ("2147483648", 0, 2147483648.0),
    ("1.5d", 0, 1.5),
    ("0x1p3", 0, 8.0),
    ("NaN", 0, None),
    ("Infinity", 0, math.inf),
    ("１２", 0, 0.0),
    ("NULL", 0, 0.0),
    ("-", 0, 0.0),
    ("12\n", 0, 12.0),
]


def test_number_cleaning(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    got = {r.t: (r.i, r.d) for r in df.select("t", clean_int(F.col("t")).alias("i"), clean_double(F.col("t")).alias("d")).collect()}
    for text, want_int, want_double in NUMBER_CASES:
        i, d = got[text]
        assert i == want_int, text
        if want_double is None:
            assert math.isnan(d), text
        else:
            assert d == want_double, text


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_width_filter_and_quarantine(spark):
    row = blank_row(sessionid="s1", provincename="P", cityname="C", requestmode=1)
    line = raw_line(row)
    assert len(line.split(",")) == N_LOG_FIELDS
    short = ",".join(line.split(",")[:84])
    longer = line + ",extra"
    empty_last = ",".join(line.split(",")[:84] + [""])
    quoted = line.replace("s1", '"a,b"', 1)  # the quote splits too and shifts every field
    values = [line, short, longer, empty_last, quoted, "", "#", "EOF"]
    parsed = parse_log(split_fields(_lines(spark, values)), keep=["line_no"])
    kept = {r.line_no: r for r in parsed.collect()}
    assert sorted(kept) == [1, 3, 4, 5]
    assert kept[3].sessionid == "s1" and kept[3].mediatype == 0
    assert kept[5].sessionid == '"a' and kept[5].advertisersid == 0
    bad = {r.line_no: r.n_fields for r in short_lines(_lines(spark, values)).collect()}
    assert bad == {2: 84, 6: 1, 7: 1, 8: 1}


def test_strings_are_verbatim(spark):
    row = blank_row(sessionid="﻿s", appname=" News ", provincename="移动 ")
    parsed = parse_log(split_fields(_lines(spark, [raw_line(row)]))).first()
    assert parsed.sessionid == "﻿s" and parsed.appname == " News " and parsed.provincename == "移动 "
    assert parsed.lat == "" and parsed.long == ""


def test_ingest_round_trip_with_each_column_in_place(spark, scratch_dir):
    # Every column gets a value derived from its own position, so swapped columns show.
    values = {}
    for i, name in enumerate(LOG_COLUMNS):
        kind = dict(blank_row()).get(name)
        values[name] = f"v{i}" if isinstance(kind, str) else i if isinstance(kind, int) else float(i) + 0.5
    row = blank_row(**values)
    src = f"{scratch_dir}/lines"
    _lines(spark, [raw_line(row)]).write.parquet(src)
    out = ingest(spark, src, f"{scratch_dir}/log").first().asDict()
    assert out == row
    with pytest.raises(Exception):
        ingest(spark, src, f"{scratch_dir}/log")
    other = ingest(spark, src, f"{scratch_dir}/log2", longitude_name="longitude")
    assert "longitude" in other.columns and "long" not in other.columns
    back = read_log(spark, f"{scratch_dir}/log2").first()
    assert back.long == "v22"
