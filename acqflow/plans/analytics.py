"""Batch analytics over line files and the shared tables: sort, words, top-k, sums, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqflow.functions import render
from acqflow.functions.text import UNICODE_DIGITS, ASCII_EQUIVALENTS, lenient_int as lenient_int_col
from acqflow.operators import ranking, words
from acqflow.operators.ordering import with_position
from acqflow.session import run_dir
from acqflow.sources.tables import read_lines, read_table

# --- DuckDB SQL building blocks ----------------------------------------------------

TOKEN_RE = r"[^ \t\n\x0B\f\r]+"


def _int32_sql(expr: str) -> str:
    """SQL for the strict 32-bit parse of ``expr`` (Unicode digits allowed)."""
    ascii_expr = f"translate({expr}, '{UNICODE_DIGITS}', '{ASCII_EQUIVALENTS}')"
    return (f"CASE WHEN regexp_full_match({ascii_expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({ascii_expr} AS INTEGER) END")


LENIENT_CTE = f"""
WITH lenient AS (
  SELECT line_id, coalesce({_int32_sql('line')}, 0) AS value FROM number_lines
)"""

PAIRS_CTE = f"""
WITH toks AS (
  SELECT line_id, line, regexp_extract_all(line, '{TOKEN_RE}') AS t FROM pair_lines
), pairs AS (
  SELECT line_id, {_int32_sql('t[1]')} AS first, {_int32_sql('t[2]')} AS second, line FROM toks
)"""

SCORES_CTE = f"""
WITH toks AS (
  SELECT line_id, regexp_extract_all(line, '{TOKEN_RE}') AS t FROM score_lines
), scores AS (
  SELECT t[1] AS key, {_int32_sql('t[2]')} AS score FROM toks WHERE len(t) >= 2
), ranked AS (
  SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC) AS INTEGER) AS rank, score
  FROM scores WHERE score IS NOT NULL
  QUALIFY rank <= 3
)"""

WORDS_CTE = f"""
WITH words AS (
  SELECT unnest(regexp_extract_all(line, '{TOKEN_RE}')) AS word FROM prose_lines
), word_count AS (
  SELECT word, count(*) AS count FROM words GROUP BY word
)"""


# --- sorting -----------------------------------------------------------------------

def report_invalid(lines: DataFrame, name: str) -> str:
    """Write lines a job cannot use to a rejects folder instead of failing; returns it."""
    path = run_dir(lines.sparkSession, f"{name}_rejects")
    lines.write.mode("overwrite").parquet(path)
    return path


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair lines by first, then second integer; whole lines returned.

    Lines without two 32-bit integers are written to a rejects folder.
    """
    lines = read_lines(spark, data_dir, "pair_lines")
    report_invalid(ranking.invalid_pair_lines(lines), "secondary_sort")
    return ranking.secondary_sort(lines)


SECONDARY_SORT_SQL = PAIRS_CTE + """
SELECT line_id, first, second, line FROM pairs
WHERE first IS NOT NULL AND second IS NOT NULL ORDER BY first, second"""


def secondary_sort_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items by supplier, then part, nulls first.

    Order key and line number follow as last sort keys: they do not change the
    stated order, but they let the range partitioner split a long run of one
    (supplier, part) pair over several tasks.
    """
    items = read_table(spark, data_dir, "lineitem").select(
        "l_suppkey", "l_partkey", "l_orderkey", "l_linenumber")
    return items.orderBy(F.col("l_suppkey").asc_nulls_first(), F.col("l_partkey").asc_nulls_first(),
                         "l_orderkey", "l_linenumber").select("l_suppkey", "l_partkey")


SECONDARY_SORT_LINEITEM_SQL = """
SELECT l_suppkey, l_partkey FROM lineitem ORDER BY l_suppkey NULLS FIRST, l_partkey NULLS FIRST"""


# --- words -------------------------------------------------------------------------

def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whitespace-separated token, with its 1-based position."""
    return words.tokenize(read_lines(spark, data_dir, "prose_lines"))


TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, regexp_extract_all(line, '{TOKEN_RE}') AS t FROM prose_lines)"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token in the prose lines."""
    return words.word_count(read_lines(spark, data_dir, "prose_lines"))


WORD_COUNT_SQL = WORDS_CTE + """
SELECT word, count FROM word_count"""


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts from rarest to most frequent, ties by word."""
    return words.word_count(read_lines(spark, data_dir, "prose_lines")).orderBy("count", "word")


WORD_COUNT_SORTED_SQL = WORD_COUNT_SQL + " ORDER BY count, word"


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over the document corpus."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return words.word_count(docs, "text")


WORD_COUNT_DOCUMENTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '{TOKEN_RE}')) AS word FROM documents)
GROUP BY word"""


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word."""
    counted = words.word_count(read_lines(spark, data_dir, "prose_lines"))
    order = [F.col("count").desc(), F.col("word").asc()]
    best = counted.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "word", "count")


TOP_WORDS_SQL = WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM word_count QUALIFY rank <= 20"""


def report_word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word,count`` report lines in sorted word-count order, with positions."""
    counted = words.word_count(read_lines(spark, data_dir, "prose_lines"))
    placed = with_position(counted, [F.col("count").asc(), F.col("word").asc()])
    return placed.select("pos", render.count_line(F.col("word"), F.col("count")).alias("text"))


REPORT_WORD_COUNT_LINES_SQL = WORDS_CTE + """
SELECT row_number() OVER (ORDER BY count, word) AS pos, word || ',' || count AS text
FROM word_count"""


# --- numbers -----------------------------------------------------------------------

def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_lines(spark, data_dir, "number_lines")
    return lines.select("line_id", lenient_int_col(F.col("line")).alias("value"))


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number line as a 32-bit integer, anything unparsable as 0."""
    return _numbers(spark, data_dir)


LENIENT_INT_SQL = LENIENT_CTE + """
SELECT line_id, value FROM lenient"""


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all lenient integers as a 64-bit value, and the row count."""
    return _numbers(spark, data_dir).agg(
        F.coalesce(F.sum(F.col("value").cast("long")), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).cast("long").alias("n"))


GLOBAL_SUM_SQL = LENIENT_CTE + """
SELECT CAST(coalesce(sum(value), 0) AS BIGINT) AS total, count(*) AS n FROM lenient"""


def write_with_sum(numbers: DataFrame, path: str) -> tuple[int, int]:
    """Write the numbers and gather their sum and count during that same write.

    ``DataFrame.observe`` collects the metric from successful tasks of the
    write action only, so a retried task is not counted twice.
    """
    obs = Observation("write_sum")
    observed = numbers.observe(
        obs, F.coalesce(F.sum(F.col("value").cast("long")), F.lit(0)).alias("total"),
        F.count(F.lit(1)).alias("n"))
    observed.write.mode("overwrite").parquet(path)
    metrics = obs.get
    return int(metrics["total"]), int(metrics["n"])


def observed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global sum gathered as a side metric of writing the parsed numbers."""
    total, n = write_with_sum(_numbers(spark, data_dir), run_dir(spark, "observed_sum"))
    schema = T.StructType([T.StructField("total", T.LongType()), T.StructField("n", T.LongType())])
    return spark.createDataFrame([(total, n)], schema)


OBSERVED_SUM_SQL = GLOBAL_SUM_SQL


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest lenient integers, duplicates kept."""
    return ranking.top_k(_numbers(spark, data_dir), "value", 3)


TOP_K_SQL = LENIENT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM lenient QUALIFY rank <= 3"""


def report_top_k_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global top three as one ``[a, b, c]`` line."""
    best = ranking.top_k(_numbers(spark, data_dir), "value", 3)
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"])
    return best.agg(render.bracket_line(ordered).alias("text"))


REPORT_TOP_K_LINE_SQL = LENIENT_CTE + """
, best AS (SELECT value, row_number() OVER (ORDER BY value DESC) AS rank FROM lenient QUALIFY rank <= 3)
SELECT '[' || coalesce((SELECT string_agg(CAST(value AS VARCHAR), ', ' ORDER BY rank) FROM best), '') || ']'
  AS text"""


# --- groups ------------------------------------------------------------------------

def _valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_lines(read_lines(spark, data_dir, "score_lines")).filter("valid")


def invalid_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lines that have no integer score, reported rather than failing the job."""
    return ranking.score_lines(read_lines(spark, data_dir, "score_lines")) \
        .filter(~F.col("valid")).select("line_id", "line")


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's three highest scores, duplicates kept.

    Lines without an integer score are written to a rejects folder.
    """
    report_invalid(invalid_score_lines(spark, data_dir), "top_k_per_group")
    ranked = ranking.top_k_per_group(_valid_scores(spark, data_dir), "key", "score", 3)
    return ranked.select("key", "rank", "score")


TOP_K_PER_GROUP_SQL = SCORES_CTE + """
SELECT key, rank, score FROM ranked"""


def report_top_k_per_group_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``key:a,b,c,`` line per key."""
    ranked = ranking.top_k_per_group(_valid_scores(spark, data_dir), "key", "score", 3)
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda s: s["score"])
    return ranked.groupBy("key").agg(render.group_line(F.col("key"), ordered).alias("text"))


REPORT_TOP_K_PER_GROUP_LINES_SQL = SCORES_CTE + """
SELECT key, key || ':' || string_agg(CAST(score AS VARCHAR) || ',', '' ORDER BY rank) AS text
FROM ranked GROUP BY key"""


def top_k_per_group_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three highest part keys per supplier over the line items, duplicates kept."""
    items = (read_table(spark, data_dir, "lineitem").select("l_suppkey", "l_partkey")
             .filter(F.col("l_suppkey").isNotNull() & F.col("l_partkey").isNotNull()))
    return ranking.top_k_per_group(items, "l_suppkey", "l_partkey", 3).select(
        "l_suppkey", "rank", "l_partkey")


TOP_K_PER_GROUP_LINEITEM_SQL = """
SELECT l_suppkey, CAST(row_number() OVER (PARTITION BY l_suppkey ORDER BY l_partkey DESC) AS INTEGER) AS rank,
       l_partkey
FROM lineitem WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
QUALIFY rank <= 3"""
