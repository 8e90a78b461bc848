"""Split and join CSV records with a variable number of fields.

``from_csv`` needs a fixed schema and alters fields with stray quotes, so it can't distinguish short
records from long ones or preserve malformed ones verbatim. This module uses the Excel dialect:

* Commas separate fields.
* A field that starts with ``"`` is quoted up to the next unescaped ``"``, or to the end of the
  text. Inside quotes, commas are literal and ``""`` is an escaped quote.
* Everything else is literal: text after the closing quote, other quotes, backslashes, whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def split_fields(text: Column, delimiter: str = ",") -> Column:
    """Split a record into an array of fields. Null or empty text returns an empty array."""
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    field_pattern = F.lit(
        rf'{delimiter_pattern}(?:"({_QUOTED_TEXT})"?)?([^{delimiter_pattern}]*+)'
    )
    prefixed_text = F.concat(F.lit(delimiter), text)
    unquoted_fields = F.zip_with(
        F.regexp_extract_all(prefixed_text, field_pattern, 1),
        F.regexp_extract_all(prefixed_text, field_pattern, 2),
        lambda quoted, rest: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    )
    return (
        F.when(text.contains('"'), unquoted_fields)
        .when(text != "", F.split(text, "\\" + delimiter))
        .otherwise(F.array().cast("array<string>"))
    )


def header_names(header_text: Column) -> Column:
    """Parse column names from a header record, stripping any leading byte-order mark."""
    return split_fields(F.regexp_replace(header_text, rf"\A{BYTE_ORDER_MARK}", ""))


def quote_field(field: Column) -> Column:
    """Quote and escape a field only if it contains a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[,"\r\n]'), quoted).otherwise(field)


def join_fields(fields: Column) -> Column:
    """Join an array of fields into a CSV record. Nulls are written as empty strings."""
    return F.array_join(F.transform(fields, quote_field), ",", "")


def requote_record(text: Column, fields: Column) -> Column:
    """Normalize quoting by applying ``join_fields`` where needed. Most records are unchanged."""
    needs_quoting = text.contains('"') | text.contains("\n") | text.contains("\r")
    return F.when(needs_quoting, join_fields(fields)).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Return true if every quote either encloses a whole field or is escaped inside one."""
    field_pattern = rf'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
    return ~text.contains('"') | text.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )


def position_of(names: Column, name: str | bool | Column) -> Column:
    """Return the 1-based position of the first element equal to ``name``, or null if absent."""
    return F.nullifzero(F.array_position(names, name).cast("int"))


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the position is null or out of bounds."""
    return F.get(fields, position - 1)
