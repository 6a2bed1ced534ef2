"""Licences of files: from their own notices, else from the nearest directory above them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqflow.llm.license_templates import NOTICES, RESERVED, all_templates
from acqflow.llm.shared import stored

MIN_SIMILARITY = 0.8
TEMPLATES = NOTICES
NOTICE = r"(?i)licen[cs]e|copyright|rights reserved|public domain|permission|warrant|redistribut"
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([-._].*)?$"
# Who holds the copyright, and since when, tells nothing about the licence.
HOLDER = (r"(?im)^[^a-z\n]*(?:copyright\b(?=[^\n]*(?:\(c\)|©|[0-9]{4}))|\(c\) *[0-9]{4}|©)"
          r"[^\n]*?(?=\. |\.?$|all rights)")
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*+)"
EMPTY_LINES = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
COMMENTS = (r'(?m)(?:^[ \t]*(?:#|//|/?\*|--|;|%)[^\n]*(?:\n|\z))++', r"(?s)/\*.*?\*/", r"(?s)<!--.*?-->", r'(?s)""".*?"""')
STATED = 1 << 30  # length that an identifier counts for: more than any text


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:\.[\p{N}]++)*+"), 0)


def template_weights(templates: Iterable[tuple[str, str]]) -> list[tuple[str, float, list[tuple[int, str, int, float]]]]:
    """For each term its rarity among licences, and (template, license, length, weight) where it is used.

    The weights of a template's terms are a vector of length 1.
    """
    counts = [(license, Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", re.sub(HOLDER, "", text).lower()))) for license, text in templates]
    users: dict[str, set[str]] = {}
    for license, own in counts:
        for term in own:
            users.setdefault(term, set()).add(license)
    rarest = math.log(len({license for license, _ in counts}) + 1) + 1
    rarity = {term: rarest - math.log(len(own)) for term, own in users.items()}
    uses: dict[str, list[tuple[int, str, int, float]]] = {term: [] for term in users}
    for number, (license, own) in enumerate(counts):
        weights = {term: (1 + math.log(n)) * rarity[term] for term, n in own.items()}
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            uses[term].append((number, license, own.total(), weight / norm))
    return [(term, rarity[term], uses[term]) for term in users]


def notice_licenses(notices: DataFrame, templates: Iterable[tuple[str, str]]) -> DataFrame:
    """The closest template of each notice: key, license, similarity (from ``MIN_SIMILARITY`` on) and the template's length.

    ``notices`` has distinct texts in notice and their keys in key. Texts are vectors of
    dampened term counts, each weighted by how few licences use the term; terms that
    no template has weigh as much as those of a single licence. So a notice's licence does not
    depend on the other files. An SPDX identifier is taken as it stands.
    """
    weights = template_weights(templates)
    rarest = max((rarity for _, rarity, _ in weights), default=1.0)
    known = notices.sparkSession.createDataFrame(
        weights, "term string, rarity double, uses array<struct<template: int, license: string, length: int, there: double>>")
    identifier = F.regexp_extract("notice", IDENTIFIER, 1)
    stated = notices.select("key", F.regexp_replace(identifier, r"([0-9])(?:-only|-or-later|\+)", "$1").alias("license"),
                            F.lit(1.0).alias("similarity"), F.lit(STATED).alias("length")).filter("license != ''")
    terms = (notices.filter(identifier == "").select("key", F.explode(_terms(F.col("notice"))).alias("term"))
             .groupBy("key", "term").agg(F.count(F.lit(1)).alias("n")))
    vectors = stored(terms.join(F.broadcast(known), "term", "left").select(
        "key", ((F.log("n") + 1) * F.coalesce("rarity", F.lit(rarest))).alias("here"), "uses"), "notice-terms")
    # A notice can't be closer to any template than to its own part in terms of templates; most texts end here.
    known_part = F.sum(F.when(F.col("uses").isNotNull(), F.col("here")**2))
    norms = stored(vectors.groupBy("key").agg(F.sqrt(F.sum(F.col("here")**2)).alias("norm"), F.sqrt(known_part).alias("most"))
                   .filter(F.col("most") >= MIN_SIMILARITY * F.col("norm") * (1 - 1e-9)).select("key", "norm"), "notice-norms")
    products = (vectors.join(norms, "key", "left_semi").select("key", "here", F.explode("uses").alias("use"))
                .groupBy("key", "use.template", "use.license", "use.length")
                .agg(F.sum(F.col("here") * F.col("use.there")).alias("product")))
    close = (products.join(norms, "key").withColumn("similarity", F.col("product") / F.col("norm"))
             .filter(F.col("similarity") >= MIN_SIMILARITY).groupBy("key")
             .agg(F.max(F.struct("similarity", "license", "length")).alias("best")))
    return close.select("key", "best.license", "best.similarity", "best.length").unionByName(stated)


def notices_of(text: str, path: str) -> Column:
    """The parts of a text that speak of rights, as their terms: sentences, lines, paragraphs, comments, and a licence file as a whole.

    Wrapped lines are joined, and copyright holders are left out. SPDX identifiers stay as they are.
    """
    clean = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), IDENTIFIER, ""), HOLDER, "")
    paragraphs = F.filter(F.split(clean, EMPTY_LINES), lambda x: x.rlike(NOTICE))
    sentences = F.flatten(F.transform(paragraphs, lambda x: F.split(
        F.regexp_replace(x, r"\n[^\p{L}\p{N}\n]*", " "), r"(?<=[.!?])\s+(?=\p{Lu})")))
    whole = F.when(F.regexp_extract(path, "([^/]*)$", 1).rlike(LICENSE_FILE), F.array(clean)).otherwise(F.array())
    parts = F.concat(F.split(clean, "\n"), sentences, paragraphs, whole,
                     *[F.regexp_extract_all(clean, F.lit(comment), 0) for comment in COMMENTS])
    spoken = F.filter(F.array_distinct(parts), lambda x: x.rlike(NOTICE))
    return F.array_distinct(F.concat(F.transform(spoken, lambda x: F.array_join(_terms(x), " ")),
                                     F.regexp_extract_all(text, F.lit(IDENTIFIER), 0)))


def file_licenses(files: DataFrame, templates: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``files`` (path, text and others, without text) with license, similarity and license_from.

    A file has the licence of that notice which is like the longest of the ``templates`` (license, text),
    as a full text or a header says more than a sentence in it; "all rights reserved" counts where
    nothing else is stated (``license_from`` is its own path). Without a notice it takes that of the
    nearest directory above it whose LICENSE or COPYING file has a licence
    (``license_from`` is that directory); else all three are null, as for a null path
    without a notice. Of several licence files in a directory the closest match counts.
    """
    files = files.drop("license", "similarity", "license_from")
    rows = files.filter(F.col("text").rlike(NOTICE)).select("path", F.explode(notices_of("text", "path")).alias("notice"))
    told = stored(rows.withColumn("key", F.md5("notice")), "notices")
    notices = stored(told.groupBy("key").agg(F.first("notice").alias("notice")), "distinct-notices")
    named = (F.col("license") != RESERVED).alias("named")
    best = told.select("path", "key").join(notice_licenses(notices, templates or all_templates()), "key").groupBy("path").agg(
        F.max(F.struct(named, "length", "similarity", "license")).alias("own"))
    own = stored(best.filter("path IS NOT NULL"), "own-licenses")

    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    folders = (own.filter(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE)).groupBy(folder.alias("above"))
               .agg(F.max(F.struct("own.named", "own.similarity", "own.license")).alias("inherited")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (files.select(folder.alias("folder")).filter("folder IS NOT NULL").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(folders, "above")
               .groupBy("folder").agg(F.max(F.struct(F.length("above"), "above", "inherited")).alias("near")))
    return (files.drop("text").withColumn("folder_", folder).join(own.withColumnRenamed("own", "own_"), "path", "left")
            .join(nearest.select(F.col("folder").alias("folder_"), F.col("near").alias("near_")), "folder_", "left")
            .select(*[c for c in files.columns if c != "text"],
                    F.coalesce("own_.license", "near_.inherited.license").alias("license"),
                    F.coalesce("own_.similarity", "near_.inherited.similarity").alias("similarity"),
                    F.when(F.col("own_").isNotNull(), F.col("path")).otherwise(F.col("near_.above")).alias("license_from")))
