"""Time column expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partnerkit.functions.text import col_


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    wall = F.convert_timezone(None, F.lit("UTC"), col_(ts).cast("timestamp_ntz"))
    return F.year(wall)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
