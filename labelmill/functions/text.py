"""Strict string matching, normalization, and regex patterns for the three label fields."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.keys import WHITESPACE

IMAGE_ID_FORMAT = r"[0-9a-f]{16}"
LABEL_CODE_FORMAT = r"/m/[0-9a-z_]++"
PLAIN_NUMBER_FORMAT = r"[0-9]++(?:\.[0-9]++)?"
# A plain decimal in [0, 1]. Validated as text because a double can't distinguish 1 from 1 + 1e-20.
CONFIDENCE_FORMAT = r"0++(?:\.[0-9]++)?|0*+1(?:\.0++)?"

VALUE_FORMATS = {
    "image_id": IMAGE_ID_FORMAT,
    "label_name": LABEL_CODE_FORMAT,
    "confidence": CONFIDENCE_FORMAT,
}


def matches(value: Column, pattern: str) -> Column:
    """Return true on a full match. Unlike ``$``, this doesn't ignore a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def keep_if_matches(value: Column, pattern: str) -> Column:
    """Return the value if it fully matches ``pattern``, otherwise null."""
    return F.when(matches(value, pattern), value)


def number_if_matches(value: Column, pattern: str) -> Column:
    """Cast the value to double if it matches, else return null. A plain cast accepts ``1d``."""
    return keep_if_matches(value, pattern).try_cast("double")


def strip_whitespace(value: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(value, F.lit(WHITESPACE))


def lower_ascii(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowercased = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    # translate is slow, and few values need it.
    return F.when(value.rlike("[A-Z]"), lowercased).otherwise(value)
