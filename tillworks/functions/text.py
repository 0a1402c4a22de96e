"""Column expressions for cleaning manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def whole_number(text: Column | str) -> Column:
    """Parse trimmed text of only ASCII digits as a 32-bit integer; otherwise return null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("int"))


def join_with_commas(values: Column | str) -> Column:
    """Join an array's non-null values into a comma-separated string."""
    return F.array_join(F.transform(values, lambda value: value.cast("string")), ",")
