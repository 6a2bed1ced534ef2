"""Rendering rows as delimited records and report lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"

# How stored records write characters that would end a field or a line, and a
# text that reads like a missing value. The backslash comes first, and last when reading.
ESCAPES = (("\\", "\\0"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
NULL_WORD = "\\z"


def escaped(text: Column) -> Column:
    """``text`` without tabs, line breaks or a bare ``null``; ordinary text is unchanged."""
    out = text
    for plain, written in ESCAPES:
        out = F.replace(out, F.lit(plain), F.lit(written))
    return F.when(text == NULL_TEXT, F.lit(NULL_WORD)).otherwise(out)


def unescaped(field: Column) -> Column:
    """The text that ``escaped`` wrote."""
    out = field
    for plain, written in reversed(ESCAPES):
        out = F.replace(out, F.lit(written), F.lit(plain))
    return F.when(field == NULL_WORD, F.lit(NULL_TEXT)).otherwise(out)


def delimited_record(cols: Sequence[Column], sep: str = "\t") -> Column:
    """One text record of the columns, escaped, a null field written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(escaped(c.cast("string")), F.lit(NULL_TEXT)) for c in cols])


def split_record(line: Column, sep: str = "\t") -> Column:
    """Fields of a record split on exactly the delimiter written, empties kept."""
    return F.split(line, _regex_quote(sep), -1)


def null_from_text(field: Column) -> Column:
    """Read the text ``null`` back as SQL NULL."""
    return F.when(field != F.lit(NULL_TEXT), field)


def count_line(word: Column, count: Column) -> Column:
    """``word,count``."""
    return F.concat(word, F.lit(","), count.cast("string"))


def group_line(key: Column, values: Column) -> Column:
    """``key:a,b,c,`` from a key and an ordered array of values."""
    return F.concat(key, F.lit(":"),
                    F.array_join(F.transform(values, lambda v: F.concat(v.cast("string"), F.lit(","))), ""))


def bracket_line(values: Column) -> Column:
    """``[a, b, c]`` from an ordered array of values."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, lambda v: v.cast("string")), ", "), F.lit("]"))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep) if sep != "\t" else "\t"
