"""Parsing of the market list text, such as ``['AB', 'CD']``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def market_codes(col: Column | str) -> Column:
    """The quoted items of a market list as an array of strings.

    ``'[]'`` gives an empty array; the code ``NA`` stays a code.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit("'([^']*)'"), 1)
