"""Policies for detecting missing keys.

Upstream sources represent missing keys in three ways. Each job picks the policy for its input:

``null``
    The field is null or empty.
``blank``
    The field is null, empty or only whitespace.
``na``
    The field is null, empty or a missing-value token such as ``NA``.

These predicates never return null, so they can be negated and counted safely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, and the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value tokens written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def not_empty(value: Column) -> Column:
    """Return true if the value is neither null nor empty."""
    return value.isNotNull() & (value != "")


def not_blank(value: Column) -> Column:
    """Return true if the value contains a non-whitespace character."""
    # Fast path: nearly all keys start with visible ASCII, so two byte comparisons avoid decoding.
    has_visible_prefix = (value >= "!") & (value < "\x7f")
    return value.isNotNull() & (
        has_visible_prefix | (F.btrim(value, F.lit(WHITESPACE)) != "")
    )


def not_missing(value: Column) -> Column:
    """Return true unless the value is null or exactly matches one of ``MISSING_TOKENS``."""
    return value.isNotNull() & ~value.isin(*MISSING_TOKENS)


KEY_POLICIES = {"null": not_empty, "blank": not_blank, "na": not_missing}


def is_valid_key(key: Column, policy: str) -> Column:
    """Return true if the key is valid under ``policy``. Keys are cast to string first."""
    if policy not in KEY_POLICIES:
        raise ValueError(
            f"Unknown key policy {policy!r}; choose from {', '.join(KEY_POLICIES)}"
        )
    return KEY_POLICIES[policy](key.cast("string"))


def empty_to_null(value: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(value != "", value)


def missing_to_null(value: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(not_missing(value), value)
