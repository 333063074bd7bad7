"""Artist credits: one text that names one or more artists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def credited_names(credit: str = "artist") -> Column:
    """The different names of a credit like ``A, B``, without white space around them; empty ones are left out."""
    parts = F.transform(F.split(credit, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))
