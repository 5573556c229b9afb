"""Text normalisation expressions (all JVM-side, inside whole-stage codegen)."""

from pyspark.sql import Column, functions as F

_EDGE_WS = r"^\s+|\s+$"


def trim_ws(col) -> Column:
    """Strip leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def blank_to_null(col) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = trim_ws(col)
    return F.when(t != "", t)


def squash_key(col) -> Column:
    """Lowercase, trim and collapse inner white-space runs to one space.

    This is how item names, companies and suppliers are matched: two
    spellings that differ only in case or spacing are the same key.
    """
    return trim_ws(F.regexp_replace(F.lower(col), r"\s+", " "))


def strip_dot_slash(col) -> Column:
    """Remove one leading ``./`` from a release path."""
    return F.regexp_replace(col, r"^\./", "")


def first_forwarded(col, unknown: str = "unknown") -> Column:
    """Client address: the first entry of a forwarded-for list, else ``unknown``."""
    first = trim_ws(F.substring_index(col, ",", 1))
    return F.when(first.isNull() | (first == ""), F.lit(unknown)).otherwise(first)


def month_start(date_col) -> Column:
    """First day of the month of a date."""
    return F.trunc(date_col, "month")
