"""Rollup jobs over the interval sink's text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqflow.functions.labels import DAY_LEN, validate_period
from acqflow.operators import counts, interval_lines
from acqflow.session import run_dir
from acqflow.sinks.partitioned import read_partitioned, replace_partition
from acqflow.sources.tables import read_interval_lines

PERIOD_ROWS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in counts.DIMENSIONS]
    + [T.StructField("new_users", T.LongType()),
       T.StructField("day", T.StringType()), T.StructField("period", T.StringType())])

REJECT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("period", T.StringType())])


def valid_interval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the well-formed seven-field interval records."""
    return interval_lines.valid_rows(read_interval_lines(spark, data_dir))


VALID_LINES_CTE = r"""
WITH split AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM interval_lines
), checked AS (
  SELECT *, coalesce(len(f) = 7 AND NOT starts_with(f[1], 'redisException:')
                     AND regexp_full_match(f[5], '[0-9]{12}') AND regexp_full_match(f[6], '[0-9]{12}')
                     AND regexp_full_match(f[7], '[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL,
                     false) AS valid
  FROM split
), valid_rows AS (
  SELECT path, line_no,
         nullif(f[1], 'null') AS appkey, nullif(f[2], 'null') AS app_name,
         nullif(f[3], 'null') AS cpid, nullif(f[4], 'null') AS phone_softversion,
         f[5] AS start_minute, f[6] AS end_minute, CAST(f[7] AS BIGINT) AS new_users
  FROM checked WHERE valid
)"""

VALID_INTERVAL_ROWS_SQL = VALID_LINES_CTE + """
SELECT * FROM valid_rows"""


def interval_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval lines the rollup cannot use, written to a rejects table and returned."""
    rejects = interval_lines.rejected_lines(read_interval_lines(spark, data_dir))
    path = run_dir(spark, "interval_line_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INTERVAL_LINE_REJECTS_SQL = VALID_LINES_CTE + """
SELECT path, line_no, line FROM checked WHERE NOT valid"""


def rollup_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every valid interval row per dimensions and hour, reruns and off-grid rows included."""
    return counts.hourly(interval_lines.valid_rows(read_interval_lines(spark, data_dir)))


ROLLUP_ALL_HOURS_SQL = VALID_LINES_CTE + """
SELECT appkey, app_name, cpid, phone_softversion, substr(end_minute, 1, 10) AS period,
       CAST(sum(new_users) AS BIGINT) AS new_users
FROM valid_rows GROUP BY ALL"""


def run_period_rollup(lines: DataFrame, period: str, out_path: str, rejects_path: str,
                      sep: str = "\t") -> None:
    """The per-period rollup job: validate, sum one day or hour, write it.

    The period is checked before anything is read. Malformed lines of the
    period's own files go to ``rejects_path/period=P``; the sums replace
    ``out_path/day=D/period=P`` and nothing else, so a rerun of the same period is idempotent.
    """
    validate_period(period)
    label = file_label(F.col("path"))
    own = label.isNull() | label.startswith(period) | F.lit(period).startswith(label)
    checked = interval_lines.with_validity(lines, sep)
    replace_partition(checked.filter(own & ~F.col("valid")).select("path", "line_no", "line"),
                      rejects_path, period=period)
    rows = interval_lines.typed_rows(checked.filter("valid"))
    summed = counts.period_rollup(rows, period).drop("period")
    replace_partition(summed, out_path, day=period[:DAY_LEN], period=period)


def file_label(path: Column) -> Column:
    """The time a file was written for: its name's leading digits, else its ``day=`` folder, else null."""
    name = F.regexp_extract(path, r"(?:^|/)([0-9]{14})_[^/]*$", 1)
    day = F.regexp_extract(path, r"/day=([0-9]{8})/", 1)
    return F.coalesce(F.nullif(name, F.lit("")), F.nullif(day, F.lit("")))


def read_period_rollup(spark: SparkSession, out_path: str, period: str) -> DataFrame:
    """Stored rows of one period, day and period read back as text."""
    rows = read_partitioned(spark, out_path, PERIOD_ROWS_SCHEMA)
    day = period[:DAY_LEN]
    return rows.filter((F.col("day") == day) & (F.col("period") == period)).select(
        *counts.DIMENSIONS, "period", "new_users")


def _period_job(spark: SparkSession, data_dir: str, period: str, name: str) -> DataFrame:
    base = run_dir(spark, name)
    run_period_rollup(read_interval_lines(spark, data_dir), period, f"{base}/rollup",
                      f"{base}/rejects")
    return read_period_rollup(spark, f"{base}/rollup", period)


# Period arguments of the two scheduled examples: one UTC day and one UTC hour
# inside the week the sample log covers.
EXAMPLE_DAY = "20260305"
EXAMPLE_HOUR = "2026030412"


def daily_rollup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup job run for one day over the interval lines."""
    return _period_job(spark, data_dir, EXAMPLE_DAY, "daily_rollup_lines")


def hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup job run for one hour over the interval lines."""
    return _period_job(spark, data_dir, EXAMPLE_HOUR, "hourly_rollup_job")


def _period_sql(period: str) -> str:
    return VALID_LINES_CTE + f"""
SELECT appkey, app_name, cpid, phone_softversion, '{period}' AS period,
       CAST(sum(new_users) AS BIGINT) AS new_users
FROM valid_rows WHERE starts_with(end_minute, '{period}') GROUP BY ALL"""


DAILY_ROLLUP_LINES_SQL = _period_sql(EXAMPLE_DAY)
HOURLY_ROLLUP_JOB_SQL = _period_sql(EXAMPLE_HOUR)
