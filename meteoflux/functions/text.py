"""Text cleaning for condition phrases and climate-zone codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode character classes: \s then covers tabs, no-break spaces and other
# Unicode white space, not only ASCII.
OUTER_WS = r"(?U)^\s+|\s+$"
INNER_WS = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs, no-break spaces and case are kept."""
    return F.trim(_col(text))


def collapse_ws(text: Column | str) -> Column:
    """Outer Unicode white space removed, inner runs turned into one space."""
    return F.regexp_replace(F.regexp_replace(_col(text), OUTER_WS, ""), INNER_WS, " ")


def normalize_text(text: Column | str) -> Column:
    """Canonical spelling of a phrase: white space collapsed as above, then Unicode lower case."""
    return F.lower(collapse_ws(text))


def zone_key(zone: Column | str) -> Column:
    """Climate-zone code for matching: outer white space removed, upper case."""
    return F.upper(F.regexp_replace(_col(zone), OUTER_WS, ""))
