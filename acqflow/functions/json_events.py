"""Parsing of JSON app-log payloads into typed event columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four payload fields an app event carries: device id, app key, promotion
# channel and app version. Every other payload field is ignored.
EVENT_FIELDS = ("phone_udid", "appkey", "cpid", "phone_softversion")

# Unquoted field names are tolerated because older clients emit them; anything
# else that is not strict JSON (single quotes, NaN, comments) is a bad record.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def payload_schema(extra_fields: tuple[str, ...] = ()) -> T.StructType:
    """The event fields, optionally with more of them, all as nullable text; nothing is inferred."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in (*EVENT_FIELDS, *extra_fields)])


# A number that the parser would write in another form, such as 2.10, 1e3 or -0, behind a colon.
_REWRITTEN_NUMBER = r":[ \t\n\r]*+(?:-0|-?[0-9]++[.eE])"
# Everything up to the next number outside strings and names, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|(?<=[\w$])[0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_payload(value: Column, extra_fields: tuple[str, ...] = ()) -> Column:
    """A struct of the four event fields (and any ``extra_fields``), as text exactly as written.

    Null unless ``value`` is one well-formed JSON object: read as the content of an
    array, it has to give exactly one. So empty text, truncated text, arrays,
    scalars, several objects and text after the object are all refused. JSON
    strings keep case, spaces and Unicode; JSON numbers keep their literal text;
    JSON null or a missing field gives null.

    The parser writes 2.10 as 2.1. Where that may happen, the fields come from a
    second parse of the payload with its numbers put in quotes.
    """
    schema = payload_schema(extra_fields)

    def objects(text: Column) -> Column:
        return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)

    closed = F.when(value.rlike(r"\}[ \t\n\r]*\z"), value)  # else a stray bracket could end the array early
    quoted = F.when(value.rlike(_REWRITTEN_NUMBER), F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"'))
    both = F.array(F.struct(objects(closed).alias("parsed"), objects(quoted).alias("as_written")))

    def fields(found: Column) -> Column:
        parsed, as_written = F.get(found["parsed"], F.lit(0)), F.get(found["as_written"], F.lit(0))
        # Objects and arrays have numbers of their own, which must not appear in quotes.
        return F.when(parsed.isNotNull(), F.struct(*[
            F.when(as_written.isNotNull() & ~parsed[n].rlike(r"^[\[{]"), as_written[n]).otherwise(parsed[n]).alias(n)
            for n in schema.names]))

    return F.get(F.transform(F.filter(both, lambda found: F.size(found["parsed"]) == 1), fields), F.lit(0))
