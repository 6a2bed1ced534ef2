"""Taking over the output of the old counting jobs, and comparing it with the new counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqflow.functions.labels import HOUR_LEN
from acqflow.operators import interval_lines
from acqflow.plans.registry_jobs import NEW_USERS_WITH_HISTORY_SQL, new_users_with_history
from acqflow.plans.rollups import VALID_LINES_CTE
from acqflow.session import run_dir
from acqflow.sources.tables import read_interval_lines
from acqflow.streaming.new_users import sum_batches

IMPORTED_SCHEMA = ("appkey string, app_name string, cpid string, phone_softversion string, start_minute string, "
                   "end_minute string, new_users bigint")


def import_interval_lines(lines: DataFrame, table_path: str, rejects_path: str) -> None:
    """Load all old output (path, line_no, line) into one table of interval counts.

    A file written again as ``<path>.rerun`` replaces the first one. Records may be tab- or
    comma-separated; lines that are neither go to the rejects table. Both tables are replaced, so importing
    again changes nothing.
    """
    checked = interval_lines.with_either_form(interval_lines.without_superseded_files(lines))
    sum_batches(interval_lines.typed_rows(checked.filter("valid"))).write.mode("overwrite").parquet(table_path)
    checked.filter(~F.col("valid")).select("path", "line_no", "line").write.mode("overwrite").parquet(rejects_path)


def import_old_interval_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old jobs' interval counts of every file and record form, as one table."""
    root = run_dir(spark, "import_old_interval_output")
    import_interval_lines(read_interval_lines(spark, data_dir), f"{root}/intervals", f"{root}/rejects")
    return spark.read.schema(IMPORTED_SCHEMA).parquet(f"{root}/intervals")


IMPORTED_CTE = VALID_LINES_CTE + r"""
, current_lines AS (
  SELECT * FROM interval_lines l WHERE NOT EXISTS (SELECT 1 FROM interval_lines r WHERE r.path = l.path || '.rerun')
), commas AS (
  SELECT path, line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t$', ''), ',') AS f FROM current_lines
), comma_rows AS (
  SELECT nullif(f[1], 'null') AS appkey, nullif(f[2], 'null') AS app_name, nullif(f[3], 'null') AS cpid,
         nullif(f[4], 'null') AS phone_softversion, f[5] AS start_minute, f[6] AS end_minute, TRY_CAST(f[7] AS BIGINT) AS new_users
  FROM commas c
  WHERE len(f) = 7 AND NOT starts_with(f[1], 'redisException:') AND regexp_full_match(f[5], '[0-9]{12}')
    AND regexp_full_match(f[6], '[0-9]{12}') AND regexp_full_match(f[7], '[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM valid_rows v WHERE v.path = c.path AND v.line_no = c.line_no)
), imported AS (
  SELECT appkey, app_name, cpid, phone_softversion, start_minute, end_minute, CAST(sum(new_users) AS BIGINT) AS new_users
  FROM (SELECT * EXCLUDE (path, line_no) FROM valid_rows WHERE path IN (SELECT path FROM current_lines)
        UNION ALL SELECT * FROM comma_rows) GROUP BY ALL
)"""

IMPORT_OLD_INTERVAL_OUTPUT_SQL = IMPORTED_CTE + """
SELECT * FROM imported"""


def compared_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Hourly new users per app, channel and version on two sides (interval counts), and their difference."""
    keys = ["appkey", "cpid", "phone_softversion", F.substring("end_minute", 1, HOUR_LEN).alias("period")]
    zero = F.lit(0).cast("long")
    both = (old.select(*keys, F.col("new_users").alias("old_count"), zero.alias("new_count"))
            .unionByName(new.select(*keys, zero.alias("old_count"), F.col("new_users").alias("new_count"))))
    sums = both.groupBy("appkey", "cpid", "phone_softversion", "period").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("old_count", "new_count")])
    return sums.withColumn("difference", F.col("new_count") - F.col("old_count"))


def compare_old_and_new_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old jobs' stored hourly counts beside those of the rebuilt job, for every group that either has."""
    return compared_counts(import_old_interval_output(spark, data_dir), new_users_with_history(spark, data_dir))


COMPARE_OLD_AND_NEW_COUNTS_SQL = f"""
SELECT appkey, cpid, phone_softversion, period, CAST(sum(o) AS BIGINT) AS old_count, CAST(sum(n) AS BIGINT) AS new_count,
       CAST(sum(n) - sum(o) AS BIGINT) AS difference
FROM (SELECT appkey, cpid, phone_softversion, substr(end_minute, 1, 10) AS period, new_users AS o, 0 AS n
      FROM ({IMPORT_OLD_INTERVAL_OUTPUT_SQL})
      UNION ALL SELECT appkey, cpid, phone_softversion, substr(end_minute, 1, 10), 0, new_users FROM ({NEW_USERS_WITH_HISTORY_SQL}))
GROUP BY ALL"""
