"""Column expressions that read CSV report lines without leaving the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its comma: either a double-quoted text ("" is an escaped
# quote, commas are literal) or a run of non-commas.  The line is read with a
# comma put in front, so every field has one; matching fields left to right
# reads a line in one linear pass and never yields an empty match.  The quoted
# runs are possessive, so a field of any length takes no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# Cell texts read as missing, as the pandas CSV reader does by default.
NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA",
)

BYTE_ORDER_MARK = "﻿"


def strip_bom(line: Column) -> Column:
    """Drop one leading U+FEFF, as some exported headers carry it."""
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undo "" escapes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def raw_fields(line: Column) -> Column:
    """The field texts of one CSV line, quotes still on (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its unquoted field texts (array<string>)."""
    return F.transform(raw_fields(line), unquote)


def field_count(line: Column) -> Column:
    """Number of fields on a CSV line."""
    return F.size(raw_fields(line))


# The digits of a count cell, captured only when the whole cell is a count.
COUNT_DIGITS = r"^([+-]?[0-9]+)(?:\.0*)?\z"


def null_if_token(text: Column) -> Column:
    """NULL for an empty cell or a missing-value token, else the text unchanged."""
    return F.when(~text.isin("", *NULL_TOKENS), text)


def parse_count(text: Column) -> Column:
    """Read a count cell: integer text, optionally with '.0…'; anything else is NULL."""
    return F.nullif(F.regexp_extract(text, COUNT_DIGITS, 1), F.lit("")).try_cast("bigint")


# A cell that reads as missing (empty or a null token) or as a count.
READABLE_CELL = "^(?:" + "|".join(re.escape(t) for t in NULL_TOKENS) + r"|[+-]?[0-9]+(?:\.0*)?)?\z"


def is_bad_count(raw: Column) -> Column:
    """True when a raw cell (before the null-token rule) is neither missing nor a count.

    A count too large for a 64-bit integer is bad as well.  NULL (no such field) is not bad.
    """
    readable = raw.rlike(READABLE_CELL)
    overflow = raw.rlike(COUNT_DIGITS) & parse_count(raw).isNull()
    return F.coalesce(~readable | overflow, F.lit(False))


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 1-based position; NULL when the position is 0 or past the end."""
    return F.get(fields, position - 1)
