"""Verdicts on page addresses from a list of hosts and paths, however long the list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqflow.llm.shared import stored

# 64-bit blocks of the Bloom filter. The most take about 50 MB in each executor and serve 4 million entries;
# a longer list only lets more addresses through to the exact join.
FEWEST_BLOCKS, MOST_BLOCKS = 1 << 15, 1 << 20
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_blocks(keys: int) -> int:
    """Blocks of a filter for so many keys: about one in 200 other addresses passes, up to the filter's largest size."""
    return min(MOST_BLOCKS, max(FEWEST_BLOCKS, -(-keys // KEYS_PER_BLOCK)))


def judge(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """``pages`` (url and others) with host, path, rule and verdict.

    ``listed`` has host, path and verdict. An entry fits its host and all
    subdomains where the page's path starts with the entry's; an entry's path
    ends in ``/`` or is a whole path. The longest fitting entry decides and is
    named in ``rule``; a page that no entry fits is not listed: ``allow``, rule null.

    Each distinct address is looked up under all keys that could be listed. A
    blocked Bloom filter, sized by the list up to a fixed bound, drops nearly all
    of them; the rest meet the list itself in an exact join, which removes the
    filter's false hits. A null url has an empty host and path.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    keys = listed.select(F.concat("host", "path").alias("key"), "verdict",
                         F.size(F.split("host", r"\.")).alias("labels"), F.size(F.split("path", "/")).alias("levels"))
    keys = stored(keys.filter("key IS NOT NULL").groupBy("key").agg(F.min("verdict").alias("verdict"),
                                                                  F.max("labels").alias("labels"),
                                                                  F.max("levels").alias("levels")), "listed-urls")
    deepest = keys.agg(F.coalesce(F.max("labels"), F.lit(1)).alias("labels"),
                       F.coalesce(F.max("levels"), F.lit(1)).alias("levels"), F.count(F.lit(1)).alias("n")).first()
    spread = "xxhash64(key, 'bits')"
    word = " | ".join(f"shiftleft(1L, CAST(shiftrightunsigned({spread}, {6 * i}) & 63 AS INT))" for i in range(BITS_PER_KEY))
    block = f"pmod(xxhash64(key), {filter_blocks(deepest['n'])})"
    bloom = keys.groupBy(F.expr(block).alias("block")).agg(F.bit_or(F.expr(word)).alias("set_bits"))

    urls = pages.select("url").distinct().select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    asked = (urls.withColumn("labels", F.split("host", r"\.")).withColumn("parts", F.split("path", "/"))
             .withColumn("domains", F.expr(f"transform(sequence(1, least(size(labels), {deepest['labels']}), 1), "
                                           "n -> array_join(slice(labels, -n, n), '.'))"))
             .withColumn("folders", F.expr(f"array_distinct(concat(transform(sequence(1, least(size(parts), {deepest['levels']}), 1), "
                                           "n -> if(n < size(parts), array_join(slice(parts, 1, n), '/') || '/', path)), array(path)))")))
    asked = asked.select("url", F.explode("domains").alias("domain"), "folders").select(
        "url", F.explode(F.transform("folders", lambda f: F.concat("domain", f))).alias("key"))
    maybe = (asked.withColumn("block", F.expr(block)).join(F.broadcast(bloom), "block")
             .withColumn("own_bits", F.expr(word)).filter("(set_bits & own_bits) = own_bits").select("url", "key"))
    best = (maybe.join(keys, "key").groupBy("url")
            .agg(F.max(F.struct(F.length("key"), "key", "verdict")).alias("found"))
            .select("url", F.col("found.key").alias("rule"), F.col("found.verdict").alias("verdict")))
    return (pages.join(best, "url", "left")
            .select(*[pages[c] for c in pages.columns], url_host("url").alias("host"), url_path("url").alias("path"),
                    "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
