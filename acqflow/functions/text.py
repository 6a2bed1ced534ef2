"""Tokenizing and strict integer parsing of text columns."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token = maximal run of characters other than space, tab, newline, vertical
# tab, form feed and carriage return. No-break and ideographic spaces are not
# separators, and no empty token is ever produced.
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"

# Whole-string signed integer written with any Unicode decimal digits.
SIGNED_DIGITS = r"\A[+-]?\p{Nd}+\z"


def tokens(line: Column) -> Column:
    """Array of whitespace-separated tokens of a text column."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def _unicode_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit and the ASCII digit of the same value.

    Built from the Unicode database by rule, so the table covers all scripts
    the running Python knows (full-width, Arabic-Indic, Devanagari ...).
    """
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_EQUIVALENTS = _unicode_digit_table()


def ascii_digits(s: Column) -> Column:
    """Replace Unicode decimal digits by their ASCII equivalents."""
    return F.translate(s, UNICODE_DIGITS, ASCII_EQUIVALENTS)


def parse_int32(s: Column) -> Column:
    """Strict 32-bit parse: optional sign then decimal digits, nothing else.

    Padding, decimals, exponents, hex and values outside the signed 32-bit range
    give null. Digits of any script count.
    """
    return F.when(s.rlike(SIGNED_DIGITS), ascii_digits(s).try_cast("int"))


def lenient_int(s: Column) -> Column:
    """``parse_int32`` with anything unparsable read as 0."""
    return F.coalesce(parse_int32(s), F.lit(0))
