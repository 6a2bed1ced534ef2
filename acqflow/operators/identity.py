"""Identity logic: who is new, to which app, and which event gets the credit.

An identity is the pair (phone_udid, appkey), compared exactly and null-safely:
case, spaces and Unicode matter, "" differs from null, and null equals null.

All steps that group by identity are aggregates, never window functions over
the whole group. Spark plans them as partial + final aggregates (sort-based for
the first-event struct, which spills like any sort), so a hot identity (a
placeholder device id shared by millions of events) is collapsed to one row per
map task before the shuffle and cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = ("phone_udid", "appkey")

# The app-key marker clients send when they do not know their app ("unknown
# app"). It can also land in the channel or version field.
UNKNOWN_APP_MARKER = "未知应用"

# Non-null join keys that encode an identity exactly: each text with null as ''
# plus whether it was null. Plain equality on them is null-safe equality on the
# identity, and grouping by them leaves the result hash-partitioned on the very
# keys the registry anti join uses, so that join does not shuffle it again.
KEY_COLUMNS = ("_udid", "_udid_null", "_app", "_app_null")


def identity_keys() -> list[Column]:
    return [F.coalesce(F.col("phone_udid"), F.lit("")).alias("_udid"),
            F.col("phone_udid").isNull().alias("_udid_null"),
            F.coalesce(F.col("appkey"), F.lit("")).alias("_app"),
            F.col("appkey").isNull().alias("_app_null")]


def with_keys(df: DataFrame) -> DataFrame:
    """``df`` with the identity key columns (kept if already present)."""
    return df if set(KEY_COLUMNS) <= set(df.columns) else df.select("*", *identity_keys())


def first_seen_keyed(events: DataFrame, tie_break: Sequence[Column] = (),
                     carry: Sequence[str] = (), also: Mapping[str, Column] | None = None) -> DataFrame:
    """``first_seen`` with the identity key columns kept, partitioned by them.

    ``also`` names further aggregates over all events of an identity.
    """
    also = also or {}
    ties = [c.alias(f"_tie{i}") for i, c in enumerate(tie_break)]
    fields = ("cpid", "phone_softversion", *carry)
    first = F.min(F.struct("arrival_ts", "seq", *ties, *fields)).alias("first")
    udid = F.when(~F.col("_udid_null"), F.col("_udid"))
    app = F.when(~F.col("_app_null"), F.col("_app"))
    return (
        events.select(*identity_keys(), "arrival_ts", "seq", *ties, *fields)
        .groupBy(*KEY_COLUMNS).agg(first, *[c.alias(name) for name, c in also.items()])
        .select(*KEY_COLUMNS, udid.alias("phone_udid"), app.alias("appkey"), app.alias("app_name"),
                "first.cpid", "first.phone_softversion", "first.arrival_ts", "first.seq",
                *[F.col(f"first.{c}") for c in carry], *also)
    )


def first_seen(events: DataFrame, tie_break: Sequence[Column] = (),
               carry: Sequence[str] = ()) -> DataFrame:
    """The first event of every identity, by smallest (arrival_ts, seq).

    ``tie_break`` adds further ascending ordering expressions after seq, for
    logs where (arrival_ts, seq) can repeat; ``carry`` names further event
    columns to take from the first event. Exact duplicates of an event do not
    change the result, so the input need not be de-duplicated first.
    """
    return first_seen_keyed(events, tie_break, carry).drop(*KEY_COLUMNS)


def carries_unknown_marker(marker: str = UNKNOWN_APP_MARKER):
    """True when appkey, cpid or phone_softversion contains the marker; nulls never match."""
    return F.coalesce(
        F.col("appkey").contains(marker)
        | F.col("cpid").contains(marker)
        | F.col("phone_softversion").contains(marker), F.lit(False))


def known_app_events(first_events: DataFrame, marker: str = UNKNOWN_APP_MARKER) -> DataFrame:
    """Drop first events carrying the unknown-app marker.

    Applied after ``first_seen``: the identity is used up even when its first
    event is dropped here.
    """
    return first_events.filter(~carries_unknown_marker(marker))


def not_in_registry(first_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep first events whose identity the registry does not hold (any batch).

    An equi-join on the identity key columns; when ``first_events`` comes from
    ``first_seen_keyed`` it is already partitioned on them and only the
    registry side is shuffled. The key columns stay on the result.
    """
    seen = registry.select(*identity_keys())
    return with_keys(first_events).join(seen, list(KEY_COLUMNS), "left_anti")


def new_first_events(events: DataFrame, registry: DataFrame | None = None,
                     drop_unknown: bool = True, tie_break: Sequence[Column] = (),
                     carry: Sequence[str] = ()) -> DataFrame:
    """First events of identities new to the registry, optionally without unknown apps."""
    firsts = first_seen_keyed(events, tie_break, carry)
    if registry is not None:
        firsts = not_in_registry(firsts, registry)
    if drop_unknown:
        firsts = known_app_events(firsts)
    return firsts.drop(*KEY_COLUMNS)


def classify_messages(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Status of every message: ``new``, ``returning`` or ``error``.

    ``messages`` holds one row per seq with the columns of
    ``events.classify_payloads``. New first events are found by aggregate and
    anti join and attached back with a join on the unique seq, which cannot skew.
    """
    valid = messages.filter("valid")
    new_seqs = not_in_registry(first_seen_keyed(valid), registry).select(
        "seq", F.lit(True).alias("is_new"))
    status = (F.when(~F.col("valid"), F.lit("error"))
              .when(F.col("is_new"), F.lit("new"))
              .otherwise(F.lit("returning")))
    return (messages.join(new_seqs, "seq", "left")
            .select("seq", "arrival_ts", status.alias("status"), "phone_udid", "appkey",
                    "app_name", "cpid", "phone_softversion"))


def identity_counts(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct identities after the log is processed, and in the registry alone.

    One aggregate over the union, flagging registry rows: one shuffle of the
    partially aggregated identities instead of two distinct counts.
    """
    both = (registry.select(*IDENTITY, F.lit(1).alias("in_registry"))
            .unionByName(events.select(*IDENTITY, F.lit(0).alias("in_registry"))))
    per_identity = both.groupBy(*IDENTITY).agg(F.max("in_registry").alias("in_registry"))
    return per_identity.agg(
        F.count(F.lit(1)).cast("long").alias("identities"),
        F.coalesce(F.sum("in_registry"), F.lit(0)).cast("long").alias("registry_identities"),
    )


def compact_registry(registry: DataFrame) -> DataFrame:
    """One row per identity, with the smallest batch that registered it."""
    return registry.groupBy(*IDENTITY).agg(F.min("batch_id").alias("batch_id"))
