"""Accent-, space- and case-insensitive name folding.

``fold(x)`` applies Unicode canonical decomposition (NFD), deletes every
non-ASCII code point and every space U+0020, then lower-cases. Chart regions
are matched to country names on this key. Spark has no NFD function, so the
decomposition is expressed as a ``translate`` table built once from Python's
``unicodedata``: each code point whose decomposition keeps ASCII characters
maps to them (always a single letter), everything else non-ASCII is deleted
by a regular expression. All work stays in JVM expressions.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Code points that are deleted after the translation: all non-ASCII, and the space.
_DELETE_PATTERN = "[^\\x00-\\x7F]| "

SQL_FUNCTION_NAME = "fold_name"


@functools.lru_cache(maxsize=1)
def decomposition_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: each non-ASCII code point
    whose canonical decomposition keeps ASCII characters, and that residue."""
    src: list[str] = []
    dst: list[str] = []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        residue = "".join(c for c in unicodedata.normalize("NFD", ch) if ord(c) < 0x80)
        if residue:
            if len(residue) != 1:
                raise ValueError(f"U+{cp:04X} decomposes to several ASCII characters")
            src.append(ch)
            dst.append(residue)
    return "".join(src), "".join(dst)


def fold_name(col: Column | str) -> Column:
    """Column expression: the folded matching key of a name; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = decomposition_table()
    return F.lower(F.regexp_replace(F.translate(c, src, dst), _DELETE_PATTERN, ""))


def fold_python(text: str | None) -> str | None:
    """The same folding in plain Python, for checks on small inputs."""
    if text is None:
        return None
    kept = "".join(c for c in unicodedata.normalize("NFD", text) if ord(c) < 0x80 and c != " ")
    return kept.lower()


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_fold_function(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register ``fold`` as a temporary SQL function, callable as ``name(x)``.

    It is a SQL function body, not a Python UDF, so calls stay inside
    whole-stage code generation.
    """
    src, dst = decomposition_table()
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN "
        f"lower(regexp_replace(translate(s, {_sql_literal(src)}, {_sql_literal(dst)}), "
        f"{_sql_literal(_DELETE_PATTERN)}, ''))"
    )
    return name


# DuckDB form of the same folding, used by the reference SQL of the queries.
DUCKDB_FOLD = "lower(regexp_replace(strip_accents({x}), '[^\\x00-\\x7F]| ', '', 'g'))"
