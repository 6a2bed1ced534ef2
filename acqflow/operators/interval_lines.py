"""Reading the text records of the interval sink back into typed rows.

A record is seven fields split on the delimiter that was written (a tab by
default), never on arbitrary whitespace, so channels with spaces and empty
channels survive. Lines that do not fit are routed to a rejects output instead
of being dropped silently or failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqflow.functions.render import null_from_text, split_record

# Prefix the old job put on records whose registry lookup failed; such rows
# carry a zero count and are not real counts.
ERROR_PREFIX = "redisException:"

# Ending of the path under which a file was written a second time.
RERUN = ".rerun"

RECORD_FIELDS = ("appkey", "app_name", "cpid", "phone_softversion", "start_minute",
                 "end_minute", "new_users")


def _record() -> Column:
    # One trailing carriage return (Windows line end) is not part of the record.
    return F.regexp_replace(F.col("line"), r"\r\z", "")


def _is_record(f: Column) -> Column:
    """Whether split fields are an interval count."""
    def field(i: int):
        # get() is null past the end, so the checks hold in any evaluation order.
        return F.get(f, i)

    valid = (
        (F.size(f) == len(RECORD_FIELDS))
        & ~field(0).startswith(ERROR_PREFIX)
        & field(4).rlike(r"\A[0-9]{12}\z")
        & field(5).rlike(r"\A[0-9]{12}\z")
        & field(6).rlike(r"\A[0-9]+\z")
        & field(6).try_cast("long").isNotNull()
    )
    return F.coalesce(valid, F.lit(False))


def with_validity(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Adds ``fields`` (split record) and ``valid`` to path, line_no, line rows."""
    return lines.withColumn("fields", split_record(_record(), sep)).withColumn("valid", _is_record(F.col("fields")))


def with_either_form(lines: DataFrame) -> DataFrame:
    """``with_validity`` for tab records and, where a line is none, comma records, which end in a tab."""
    tab = with_validity(lines)
    comma = tab.withColumn("by_comma", F.when(~F.col("valid"), split_record(F.regexp_replace(_record(), r"\t\z", ""), ",")))
    return (comma.withColumn("fields", F.coalesce("by_comma", "fields"))
            .withColumn("valid", F.col("valid") | _is_record(F.col("by_comma"))).drop("by_comma"))


def without_superseded_files(lines: DataFrame) -> DataFrame:
    """``lines`` without those of files that were written again, as ``<path>.rerun``."""
    again = lines.select("path").filter(F.col("path").endswith(RERUN)).distinct()
    return lines.join(again.select(F.expr(f"left(path, length(path) - {len(RERUN)})").alias("path")), "path", "left_anti")


def valid_rows(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Typed interval rows of the well-formed records; the text ``null`` reads as null."""
    return typed_rows(with_validity(lines, sep).filter("valid"))


def typed_rows(checked: DataFrame) -> DataFrame:
    """Typed columns of ``with_validity`` rows already known to be valid."""
    f = F.col("fields")
    return checked.select(
        "path", "line_no",
        *[null_from_text(F.get(f, i)).alias(name) for i, name in enumerate(RECORD_FIELDS[:4])],
        F.get(f, 4).alias("start_minute"), F.get(f, 5).alias("end_minute"),
        F.get(f, 6).cast("long").alias("new_users"),
    )


def rejected_lines(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Lines the rollup cannot use, copied unchanged."""
    return with_validity(lines, sep).filter(~F.col("valid")).select("path", "line_no", "line")
