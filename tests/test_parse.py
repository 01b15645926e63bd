"""Parsing rules on hand-written lines, including irregular and malformed ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logsift.operators import parse

PREFIX = "h1 - - [05/Mar/2024:23:30:00 -0400] "

# (request and status tail, method, url, code)
ACCEPTED = [
    ('"GET /a HTTP/1.0" 200 12', "GET", "/a", "200"),
    ('"GET /a b HTTP/1.0" 404 -', "GET", "/a", "404"),
    ('"get /a HTTP/1.0" 200 1', "get", "/a", "200"),
    ('"GET /a" 200 1', "GET", "/a", "200"),
    ('"/a HTTP/1.0" 400 -', "NONE", "/a", "400"),
    ('"/ HTTP/1.0" 400 -', "/", "HTTP/1.0", "400"),
    ('"get /a" 400 -', "NONE", "get", "400"),
    ('"/a" 400 -', "NONE", "/a", "400"),
    ('"GET " 400 -', "NONE", "GET", "400"),
    ('"" 400 -', "NONE", "", "400"),
    ('" " 500 -', None, None, "500"),
    ('"GET  /a HTTP/1.0" 200 1', "GET", "", "200"),
    ('" /a" 400 -', "", "/a", "400"),
    ('"GET /a"b HTTP/1.0" 404 -', "GET", "/a", "404"),
    ('"GET /a?x=1 HTTP/1.0" 200 1', "GET", "/a?x=1", "200"),
    ('"GET /a HTTP/1.0" - -', "GET", "/a", "-"),
    ('"GET /a HTTP/1.0"  200 1', "GET", "/a", ""),
    ('"GET /a[1] HTTP/1.0" 200 1', "GET", "/a[1]", "200"),
    ('"GET /a HTTP/1.0"200 1', "GET", "/a", "00"),
    ('"GET /éα中� HTTP/1.0" 200 1\r', "GET", "/éα中�", "200"),
]

REJECTED = [
    ("", "no_timestamp"),
    ("   ", "no_timestamp"),
    ("garbage", "no_timestamp"),
    ("x] h1 [05/Mar/2024:23:30:00 -0400] \"GET /a\" 200 1", "no_timestamp"),
    (PREFIX + "GET /a 200 1", "no_request"),
    (PREFIX + '"GET /a 200 1', "no_request"),
    ('h1 - - [05/Foo/2024:23:30:00 -0400] "GET /a" 200 1', "bad_timestamp"),
    ('h1 - - [05/Mar/2024:23:30:00] "GET /a" 200 1', "bad_timestamp"),
    ('h1 - - [31/Apr/2024:23:30:00 -0400] "GET /a" 200 1', "bad_timestamp"),
    ('h1 - - [05/Mar/2024:24:00:00 -0400] "GET /a" 200 1', "bad_timestamp"),
    ('h1 - - [5/Mar/2024:23:30:00 -0400] "GET /a" 200 1', "bad_timestamp"),
    (PREFIX + '"GET /a HTTP/1.0" 200', "no_status"),
    (PREFIX + '"GET /a HTTP/1.0" 200 1 "-" "agent x"', "no_status"),
]


def _frame(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_no bigint, value string").withColumn("file_id", F.lit(7).cast("bigint"))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_accepted_lines(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _frame(spark, [PREFIX + tail for tail, *_ in ACCEPTED])
        got = {r.line_no: r for r in parse.parse_logs(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(got) == len(ACCEPTED)
    for i, (_, method, url, code) in enumerate(ACCEPTED):
        r = got[i]
        assert (r.method, r.url, r.code) == (method, url, code), ACCEPTED[i]
        assert r.date == dt.date(2024, 3, 5)


def test_rejected_lines_with_first_reason(spark):
    df = _frame(spark, [v for v, _ in REJECTED])
    got = {r.line_no: r.reason for r in parse.quarantine_lines(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REJECTED)}
    assert parse.parse_logs(df).count() == 0


def test_status_is_whole_number_or_null(spark):
    tails = ['"GET /a" 200 1', '"GET /a" - 1', '"GET /a" 000 1', '"GET /a" 600 1', '"GET /a" 5x0 1', '"GET /a" 99999999999 1']
    df = _frame(spark, [PREFIX + t for t in tails])
    got = [r.status for r in parse.parse_logs(df).orderBy("line_no").collect()]
    assert got == [200, None, 0, 600, None, None]


def test_lower_and_upper_case_months(spark):
    df = _frame(spark, ['h - - [05/mar/2024:01:00:00 +0930] "GET /" 200 1', 'h - - [05/MAR/2024:01:00:00 +0930] "GET /" 200 1'])
    assert [r.date for r in parse.parse_logs(df).collect()] == [dt.date(2024, 3, 5)] * 2


def test_strict_validation_fails_with_reason(spark):
    good = _frame(spark, [PREFIX + '"GET /a HTTP/1.0" 200 1'])
    assert parse.require_valid(good).count() == 1
    bad = _frame(spark, [PREFIX + '"GET /a HTTP/1.0" 200 1', PREFIX + '"GET /a HTTP/1.0" 200'])
    with pytest.raises(parse.MalformedLogError, match="no_status"):
        parse.require_valid(bad)


def test_details_bytes_host_and_instant(spark):
    df = _frame(
        spark,
        [
            'gw.example - - [31/Aug/2031:23:30:00 -0400] "GET /a HTTP/1.0" 200 1228\r',
            'gw.example - - [31/Aug/2031:23:30:00 -0400] "GET /a HTTP/1.0" 304 -',
        ],
    )
    rows = parse.with_details(parse.parse_logs(df)).orderBy("line_no").collect()
    assert [r.bytes for r in rows] == [1228, None]
    assert rows[0].host == "gw.example"
    assert rows[0].hour == 23
    assert rows[0].date == dt.date(2031, 8, 31)
    utc = spark.createDataFrame([(rows[0].instant,)], "t timestamp").selectExpr("unix_seconds(t) AS s").first().s
    assert utc == int(dt.datetime(2031, 9, 1, 3, 30, tzinfo=dt.timezone.utc).timestamp())


def test_leap_days_and_extreme_offsets(spark):
    # Made-up lines: stamps at the edges of what is a real time.
    stamps = {
        "29/Feb/2024:10:00:00 +0000": True,
        "29/Feb/2023:10:00:00 +0000": False,
        "29/Feb/1900:10:00:00 +0000": False,
        "30/Feb/2024:10:00:00 +0000": False,
        "31/Apr/2024:10:00:00 +0000": False,
        "01/Mar/2024:10:00:00 +1759": True,
        "01/Mar/2024:10:00:00 -1800": True,
        "01/Mar/2024:10:00:00 +1801": False,
        "01/Mar/2024:10:00:00 +1860": False,
    }
    rows = [(s, f'h - - [{s}] "GET /a HTTP/1.0" 200 1') for s in stamps]
    got = spark.createDataFrame(rows, "stamp string, value string")
    got = {r["stamp"]: r["reason"] for r in parse.with_reason(got).collect()}
    assert got == {s: None if ok else "bad_timestamp" for s, ok in stamps.items()}


def test_filters_on_parsed_fields_stay_small_enough_to_be_compiled(spark):
    """The JVM runs methods of more than 8000 bytes many times slower, as it never compiles them."""
    lines = spark.createDataFrame([("a", 1)], "value string, n int").groupBy("n").agg(F.min("value").alias("value"))
    requests = parse.with_details(parse.parse_logs(lines))
    asked = requests.where("method = 'GET' AND code = '200' AND url IS NOT NULL").groupBy("url", "instant").agg(F.sum("bytes"), F.min("host"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = asked._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", plan)]
    assert sizes and max(sizes) <= 8000
