"""Country lookup: attach ISO-3 codes to chart regions by folded name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.folding import fold_name
from chartlens.session import broadcast_if_small


def folded_key(col: str):
    """Folded matching key of a column already filtered to non-null values.

    The fold of a non-null name is never null; wrapping it in ``coalesce``
    tells the optimiser so, which stops it from inferring an
    ``isnotnull(fold(name))`` filter and pushing that per-row fold below
    the distinct aggregate into the scan.
    """
    return F.coalesce(fold_name(col), F.lit(""))


def country_keys(countries: DataFrame) -> DataFrame:
    """(key, iso3, country_common) for every country row with a name."""
    named = countries.filter(F.col("country_common").isNotNull())
    return named.select(folded_key("country_common").alias("_key"), "iso3", "country_common")


def region_country_map(regions: DataFrame, countries: DataFrame, region_col: str = "region") -> DataFrame:
    """(region, iso3, country_common) for every distinct region of
    ``regions`` that matches a country by folded name. The fold runs once
    per distinct region name, never per entry."""
    names = regions.select(region_col).filter(F.col(region_col).isNotNull()).distinct()
    keyed = names.withColumn("_key", folded_key(region_col))
    return keyed.join(broadcast_if_small(country_keys(countries)), "_key").drop("_key")


def join_countries(
    df: DataFrame,
    countries: DataFrame,
    region_col: str = "region",
    country_col: str = "country",
    keep_common: bool = False,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Inner join ``df`` to the countries whose folded common name equals the
    folded ``region_col``; ``country_col`` holds the iso3 code.

    A region matching several country rows gives one row each; unmatched
    regions and null regions vanish. The match is first resolved on the
    distinct region names of ``df`` (a small map; adaptive execution
    broadcasts it after measuring it, or falls back to a shuffle join),
    then joined on the plain region column, so the optimiser only infers a
    cheap ``isnotnull(region)`` filter for the scan. Pass the fact
    table as ``regions`` when ``df`` is an expensive aggregate: the names
    then come from a scan of the region column alone instead of a second
    evaluation of ``df``.
    """
    source = df if regions is None else regions
    mapping = region_country_map(source, countries, region_col)
    out = df.join(mapping, region_col, "inner").withColumnRenamed("iso3", country_col)
    if not keep_common:
        out = out.drop("country_common")
    return out
