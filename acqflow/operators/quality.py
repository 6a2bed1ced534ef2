"""Delivery-quality measures of the message log.

Late arrivals: within one queue shard, a message is late when an earlier
offset of the same shard arrived after it. The running maximum of arrival time
over offsets is computed in two levels so no window holds more than one block
of offsets: a per-block maximum, a prefix maximum over a shard's blocks (one row
per block), and a running maximum inside each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqflow.functions.labels import HOUR_FORMAT, utc_format
from acqflow.sources.log_stream import OFFSET_BITS

BLOCK_BITS = 16


def late_arrivals(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Each distinct message with ``shard``, ``offset`` and ``lateness_us`` (0 when on time)."""
    m = messages.select(
        F.shiftright("seq", OFFSET_BITS).alias("shard"),
        F.col("seq").bitwiseAND(F.lit((1 << OFFSET_BITS) - 1)).alias("offset"),
        F.unix_micros("arrival_ts").alias("us"), "arrival_ts",
    ).withColumn("block", F.shiftright("offset", block_bits))
    before = Window.unboundedPreceding
    per_block = m.groupBy("shard", "block").agg(F.max("us").alias("block_max"))
    prefix = per_block.select(
        "shard", "block",
        F.max("block_max").over(Window.partitionBy("shard").orderBy("block").rowsBetween(before, -1))
        .alias("before_block"))
    inside = m.withColumn(
        "inside_before",
        F.max("us").over(Window.partitionBy("shard", "block").orderBy("offset").rowsBetween(before, -1)))
    prior = F.greatest(F.col("before_block"), F.col("inside_before"))
    return (inside.join(prefix, ["shard", "block"])
            .select("shard", "offset", "arrival_ts",
                    F.greatest(prior - F.col("us"), F.lit(0)).cast("long").alias("lateness_us")))


def late_arrivals_by_hour(messages: DataFrame) -> DataFrame:
    """Per shard and UTC arrival hour: messages, late messages and the largest lateness."""
    late = late_arrivals(messages)
    return (late.groupBy("shard", utc_format(F.col("arrival_ts"), HOUR_FORMAT).alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("messages"),
                 F.count(F.when(F.col("lateness_us") > 0, F.lit(1))).cast("long").alias("late_messages"),
                 (F.max("lateness_us") / 1e6).alias("max_lateness_sec")))


def payload_digest(value: Column) -> list[Column]:
    """A fixed-size stand-in for a payload's text: two independent 64-bit hashes and the length.

    Grouping by it shuffles about 20 bytes per message instead of the whole
    text; two texts share it with probability around 2^-128 per pair.
    """
    return [F.xxhash64(value).alias("_h1"), F.xxhash64(F.lit("payload"), value).alias("_h2"),
            F.length(value).alias("_len")]


def retries_by_hour(payloads: DataFrame) -> DataFrame:
    """Per UTC hour of a payload's first delivery: payloads, deliveries and retries.

    ``payloads`` has seq, arrival_ts and value; copies redelivered under the same
    seq count once. A retry repeats a payload's exact text under a new seq.
    Payloads are hashed before anything is grouped, so no payload text is
    shuffled, and a payload sent millions of times costs one row per task.
    """
    messages = payloads.select("seq", "arrival_ts", *payload_digest(F.col("value"))).dropDuplicates(["seq"])
    per_payload = messages.groupBy("_h1", "_h2", "_len").agg(
        F.min("arrival_ts").alias("first_ts"), F.count(F.lit(1)).cast("long").alias("deliveries"))
    return (per_payload.groupBy(utc_format(F.col("first_ts"), HOUR_FORMAT).alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("payloads"),
                 F.sum("deliveries").cast("long").alias("deliveries"),
                 F.sum(F.col("deliveries") - 1).cast("long").alias("retries")))


def clock_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per app: messages with a client time, approximate median and 95th
    percentile of arrival minus client time in seconds, the largest lag and
    the number of messages more than a day behind.

    Takes ``appkey``, ``arrival_ts`` and ``client_ts`` (the payload's ``ts``
    text: epoch milliseconds on the client's clock).
    """
    client_ms = F.col("client_ts").try_cast("long")
    lag = ((F.unix_micros("arrival_ts") - F.try_multiply(client_ms, F.lit(1000))) / 1e6).alias("lag_sec")
    lags = messages.select("appkey", lag).filter(F.col("lag_sec").isNotNull())
    q = F.percentile_approx("lag_sec", [0.5, 0.95], accuracy)
    return (lags.groupBy("appkey")
            .agg(F.count(F.lit(1)).cast("long").alias("messages"), q.alias("q"),
                 F.max("lag_sec").alias("max_lag_sec"),
                 F.count(F.when(F.col("lag_sec") > 86_400, F.lit(1))).cast("long").alias("over_a_day"))
            .select("appkey", "messages", F.col("q")[0].alias("p50_lag_sec"),
                    F.col("q")[1].alias("p95_lag_sec"), "max_lag_sec", "over_a_day"))
