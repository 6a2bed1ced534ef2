"""Small made-up tables written as Parquet, for hand-sized tests."""

from __future__ import annotations

import datetime as dt
import json

from acqflow.sources.tables import APP_LOG_SCHEMA, REGISTRY_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def payload(**fields) -> str:
    return json.dumps(fields, ensure_ascii=False)


def write_tables(spark, folder: str, app_log=None, seen=None, **line_tables) -> str:
    """Write the given rows as ``<name>.parquet`` tables in ``folder``."""
    if app_log is not None:
        spark.createDataFrame(app_log, APP_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/app_log.parquet")
    spark.createDataFrame(seen or [], REGISTRY_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/seen_identities.parquet")
    for name, rows in line_tables.items():
        schema = "path string, line_no int, line string" if name == "interval_lines" \
            else "line_id bigint, line string"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


UNKNOWN = "未知应用"


def hand_log():
    # Made-up log messages; times on 2018-11-22 UTC.
    m = []

    def add(seq, at, value, key=None):
        m.append((seq, ts(f"2018-11-22 {at}"), key, value))

    add(1, "12:01:00", payload(phone_udid="u1", appkey="1002", cpid="c1", phone_softversion="1.0"))
    add(2, "12:02:00", '{"phone_udid":"u2","appkey":1002,"cpid":"c1","phone_softversion":"1.0"}')
    add(3, "12:03:00", payload(phone_udid="u1", appkey="1002", cpid="c2", phone_softversion="1.1"))
    add(4, "12:09:59", payload(phone_udid="u1", appkey="1003", cpid="c1", phone_softversion="1.0"))
    add(5, "12:10:00", payload(phone_udid="u3", appkey="1002", cpid="c1", phone_softversion="1.0"))
    add(6, "12:10:00", payload(phone_udid="u3", appkey="1002", cpid="c2", phone_softversion="1.0"))
    add(7, "12:11:00", payload(phone_udid="u4", appkey="1002", cpid=UNKNOWN, phone_softversion="1.0"))
    add(8, "12:12:00", payload(phone_udid="u4", appkey="1002", cpid="c1", phone_softversion="1.0"))
    add(9, "12:13:00", '{"phone_udid":')
    add(10, "12:14:00", payload(appkey="1002", phone_softversion="1.0"))
    add(11, "12:15:00", payload(appkey="1002", cpid="c1", phone_softversion="1.0"))
    add(12, "12:55:00", payload(phone_udid="u5", appkey="1002", cpid="auto_update", phone_softversion="1.0"))
    add(13, "12:56:00", payload(phone_udid="u6", appkey="1002", cpid="app store", phone_softversion="1.0"))
    add(14, "13:00:00", payload(phone_udid="u7", appkey="1002", cpid="c1", phone_softversion="1.0"))
    # Odd rows: a redelivered copy, a client retry under a new seq, unquoted
    # names, an array, blank and null payloads.
    add(1, "12:01:00", payload(phone_udid="u1", appkey="1002", cpid="c1", phone_softversion="1.0"))
    add(15, "13:05:00", payload(phone_udid="u7", appkey="1002", cpid="c9", phone_softversion="1.0"))
    add(16, "13:06:00", '{phone_udid:"u8",appkey:"1002",cpid:"c1",phone_softversion:"1.0"}')
    add(17, "13:07:00", '[{"phone_udid":"u9","appkey":"1002"}]')
    add(18, "13:08:00", "   ")
    add(19, "13:09:00", None)
    return m
