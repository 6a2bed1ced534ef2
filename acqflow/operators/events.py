"""From delivered log messages to typed app events and quarantined rejects.

Payloads are parsed once, right after the scan, and only the small event
columns travel through shuffles; the raw JSON text is carried only for the few
rejected messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.functions.json_events import EVENT_FIELDS, parse_payload

EVENT_COLUMNS = ("seq", "arrival_ts", "phone_udid", "appkey", "app_name", "cpid",
                 "phone_softversion")


def dedupe_messages(log: DataFrame) -> DataFrame:
    """One row per message position ``seq``; redelivered copies are identical.

    ``dropDuplicates`` plans a partial aggregate, so copies within a map task
    are merged before the shuffle.
    """
    return log.dropDuplicates(["seq"])


def parsed_payloads(log: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """The log with ``_p``, the payload parsed once.

    The struct comes out of a one-element ``explode``: a filter on it cannot be
    pushed below the generator, so the JSON text is parsed once per message
    instead of once in the filter and again in the projection.
    """
    parsed = parse_payload(F.col("value"), extra_fields)
    return log.select("*", F.explode(F.array(parsed)).alias("_p"))


def classify_payloads(log: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Every message with ``valid`` (is one JSON object) and its event fields.

    A narrow projection: no shuffle. ``app_name`` is a copy of ``appkey``;
    ``extra_fields`` are further payload fields, as text.
    """
    parsed = F.col("_p")
    return parsed_payloads(log.select("seq", "arrival_ts", "value"), extra_fields).select(
        "seq", "arrival_ts",
        parsed.isNotNull().alias("valid"),
        *[parsed[name].alias(name) for name in (*EVENT_FIELDS, *extra_fields)],
    ).withColumn("app_name", F.col("appkey"))


def parse_events(log: DataFrame, dedupe: bool = True,
                 extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Typed app events of the messages that hold a JSON object.

    With ``dedupe`` the result has one row per ``seq``; without it, redelivered
    copies stay, which is harmless for duplicate-insensitive steps such as
    ``first_seen`` and saves a shuffle.
    """
    events = classify_payloads(log, extra_fields).filter("valid").select(*EVENT_COLUMNS, *extra_fields)
    return events.dropDuplicates(["seq"]) if dedupe else events


def rejected_events(log: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object, once per ``seq``.

    Columns seq, arrival_ts and the raw value, for a rejects table.
    """
    parsed = parsed_payloads(log.select("seq", "arrival_ts", "value"))
    bad = parsed.filter(F.col("_p").isNull())
    return bad.select("seq", "arrival_ts", "value").dropDuplicates(["seq"])
