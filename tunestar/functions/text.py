"""Text helpers over log fields, all built-in (JVM) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def platform(user_agent: Column | str) -> Column:
    """Text between the first '(' and the next ';' or ')' of a user agent, trimmed.

    Null when the agent is null or holds no '('.
    """
    ua = _col(user_agent)
    inside = F.regexp_extract(ua, r"\(([^;)]*)", 1)
    return F.when(F.instr(ua, "(") > 0, F.trim(inside))


def region(location: Column | str) -> Column:
    """Text after the last ', ' of a location, trimmed; null without ', '."""
    loc = _col(location)
    tail = F.regexp_extract(loc, r".*, (.*)$", 1)
    return F.when(F.instr(loc, ", ") > 0, F.trim(tail))
