"""Account label cleaning."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_label(label: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs, case and inner text stay."""
    return F.trim(label, F.lit(" "))


def plain_form(label: Column) -> Column:
    """A label without differences of case (A-Z) and white space, for comparing wordings."""
    lower = F.translate(label, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lower, "[ \\u00a0\\t\\r\\n]+", " "))


def is_filler(trimmed: Column) -> Column:
    """A filler line has no label once trimmed (NULL or empty)."""
    return trimmed.isNull() | (trimmed == F.lit(""))
