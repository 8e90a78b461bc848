"""Strict JSON parsing.

Spark's JSON functions are lenient: they ignore trailing text, return partial results for truncated
documents and coerce types. A corrupt report must not be accepted as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one complete, valid JSON object. Never returns null.

    The text is parsed as the first element of an array, followed by a sentinel containing its hash.
    The sentinel is parsed as the second element only if the text is valid with no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    parsed_sentinels = F.from_json(
        wrapped_json, "array<struct<_seal string>>", _STRICT
    )["_seal"]
    return F.slice(parsed_sentinels, 2, 2).eqNullSafe(F.array(sentinel)) & text.rlike(
        r"\A[ \t\r\n]*+\{"
    )


def value_of_type(variant: Column, type_name: str) -> Column:
    """Extract a variant as ``bigint``, ``boolean`` or ``string``; null if its JSON type differs."""
    return F.when(
        F.schema_of_variant(variant) == type_name.upper(),
        F.try_variant_get(variant, "$", type_name),
    )
