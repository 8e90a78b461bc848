"""Infer a column's type from its string values.

Each value is mapped to a bitmask of compatible types, and the column's candidate types are their
intersection. This is a ``bit_and``, so inference takes one partially aggregated pass at any scale.

Spark's ``inferSchema`` isn't used because it parses ``001d`` as a number, converts ISO strings to
dates and infers string for any numeric column that contains ``NA``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.keys import not_missing
from labelmill.functions.text import matches

# Eighteen digits always fit into 64 bits.
INTEGER_FORMAT = r"[+-]?[0-9]{1,18}"
DECIMAL_FORMAT = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
BOOLEAN_FORMAT = r"(?i)true|false"

_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4


def inferred_type(value: Column) -> Column:
    """Aggregate to the first of bigint, double, boolean and string compatible with all values.

    Missing values are compatible with double and boolean but not bigint, so an integer column with
    missing values is inferred as double.
    """
    # Signs, decimal points and digits sort in ["+", ":"), so most text skips the regex checks.
    may_be_number = (value >= "+") & (value < ":") & ~value.startswith("/")
    numeric_type_mask = (
        F.when(~value.contains(".") & matches(value, INTEGER_FORMAT), _BIGINT | _DOUBLE)
        .when(matches(value, DECIMAL_FORMAT), _DOUBLE)
        .otherwise(0)
    )
    value_type_mask = (
        F.when(~not_missing(value), _DOUBLE | _BOOLEAN)
        .when(may_be_number, numeric_type_mask)
        .when(
            (F.octet_length(value) <= len("false")) & matches(value, BOOLEAN_FORMAT),
            _BOOLEAN,
        )
        .otherwise(0)
    )
    column_type_mask = F.bit_and(value_type_mask)
    return (
        F.when(column_type_mask.bitwiseAND(_BIGINT) != 0, "bigint")
        .when(column_type_mask.bitwiseAND(_DOUBLE) != 0, "double")
        .when(column_type_mask.bitwiseAND(_BOOLEAN) != 0, "boolean")
        .otherwise("string")
    )
