"""Column functions on small literal inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acqflow.functions import labels, render, text


@pytest.mark.parametrize("raw,want", [
    ("7", 7), ("+7", 7), ("-7", -7), ("007", 7), ("-0", 0), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), ("-2147483649", None), (" 7", None),
    ("7 ", None), ("7.5", None), ("1e3", None), ("0x1F", None), ("", None), ("+", None),
    ("+-1", None), ("１２", 12), ("٣٤", 34), ("۵", 5), ("\U0001D7D9\U0001D7D8", 10), ("1٢", 12),
    ("١٢٣٤٥٦٧٨٩٠١", None), ("½", None), ("²", None),
])
def test_parse_int32(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "s string").select(text.parse_int32(F.col("s"))).first()[0]
    assert got == want


def test_lenient_int_null_is_zero(spark):
    assert spark.createDataFrame([(None,)], "s string").select(text.lenient_int(F.col("s"))).first()[0] == 0


def test_tokens_keep_no_break_and_ideographic_spaces(spark):
    line = " a b\tc　d  e\x0bf\x0cg\rh\ni "
    got = spark.createDataFrame([(line,)], "s string").select(text.tokens(F.col("s"))).first()[0]
    assert got == ["a b", "c　d", "e", "f", "g", "h", "i"]
    assert spark.createDataFrame([("   ",)], "s string").select(text.tokens(F.col("s"))).first()[0] == []


def test_windows_and_labels(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2026, 3, 4, 12, 9, 59, 999999, tzinfo=utc),),
            (dt.datetime(2026, 3, 4, 12, 10, tzinfo=utc),),
            (dt.datetime(2026, 3, 4, 23, 55, tzinfo=utc),)]
    df = spark.createDataFrame(rows, "ts timestamp").select(
        labels.minute_label(labels.interval_start(F.col("ts"))).alias("start"),
        labels.end_minute_label(labels.interval_start(F.col("ts"))).alias("end"))
    assert [tuple(r) for r in df.collect()] == [
        ("202603041200", "202603041209"), ("202603041210", "202603041219"),
        ("202603042350", "202603042359")]


def test_record_rendering(spark):
    df = spark.createDataFrame([("a", None, "")], "x string, y string, z string")
    line = df.select(render.delimited_record([F.col("x"), F.col("y"), F.col("z")])).first()[0]
    assert line == "a\tnull\t"
    back = spark.createDataFrame([(line,)], "v string").select(
        render.split_record(F.col("v"))).first()[0]
    assert back == ["a", "null", ""]
    arr = spark.createDataFrame([([90, 90, 80],)], "v array<int>")
    assert arr.select(render.group_line(F.lit("k"), F.col("v"))).first()[0] == "k:90,90,80,"
    assert arr.select(render.bracket_line(F.col("v"))).first()[0] == "[90, 90, 80]"


def test_payloads_are_one_strict_object_with_numbers_as_written(spark):
    from acqflow.functions.json_events import parse_payload
    given = {'{"cpid":"a"}': "a", ' {cpid:"a"} ': "a", '{"cpid":2.10}': "2.10", '{"cpid" : 1e3, "x":1}': "1e3", '{"cpid":"2.10"}': "2.10",
             '{"ext":{"cpid":2.1},"cpid":"2.10"}': "2.10", '{"note":"cpid: 2.1","cpid":"2.10"}': "2.10", '{"cpid":-0}': "-0",
             '{"cpid":1e400}': "1e400", '{a1:[1.0,2],cpid:3.00}': "3.00", '{"x":"\\"cpid\\":1.5","cpid":1.50}': "1.50",
             '{"cpid":{"a":1}, "b":1.0}': '{"a":1}', '{"cpid":1002}': "1002", '{"cpid":-0.50}': "-0.50", "{}": None}
    refused = ['{"cpid":"a"}{"cpid":"b"}', '{"cpid":"a"},{"cpid":"b"}', '{"cpid":"a"}}', '{"cpid":"a"} junk }', '[{"cpid":"a"}]', "", " ",
               None, "1", "null", '{"cpid":"a"', "{'cpid':'a'}", '{"cpid":01.0}', '{"cpid":"a"}]', '{"cpid":NaN}']
    rows = spark.createDataFrame([(v,) for v in [*given, *refused]], "value string").select("value", parse_payload(F.col("value")).alias("p"))
    found = {r.value: r.p for r in rows.collect()}
    assert {v: found[v].cpid for v in given} == given
    assert [v for v in refused if found[v] is not None] == []


def test_labels_are_utc_where_clocks_change(spark):
    from acqflow.functions.labels import minute_label
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = {1772937000: "202603080230", 1772951400: "202603080630", -1: "196912312359"}
        rows = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", minute_label(F.timestamp_seconds("s")).alias("label"))
        assert {r.s: r.label for r in rows.collect()} == seconds
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
