"""Matching chart regions to countries by folded name, and its diagnostics.

Every report first reduces the chart table to its distinct regions (one
partial aggregate), so the name folding runs once per region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.folding import DUCKDB_FOLD as _FOLD
from chartlens.functions.folding import fold_name
from chartlens.operators.lookup import country_keys, folded_key
from chartlens.session import broadcast_if_small


def region_volumes(charts: DataFrame) -> DataFrame:
    """Per distinct non-null region: entries and streams."""
    return (
        charts.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("streams").alias("streams"))
    )


def fold_region_names(charts: DataFrame, countries: DataFrame) -> DataFrame:
    """Every distinct region and country common name with its folded key and
    where it occurs ('region', 'country' or 'both')."""
    regions = charts.filter(F.col("region").isNotNull()).select(F.col("region").alias("name")).distinct()
    names = countries.filter(F.col("country_common").isNotNull()).select(F.col("country_common").alias("name")).distinct()
    both = regions.withColumn("_r", F.lit(True)).join(names.withColumn("_c", F.lit(True)), "name", "full")
    source = F.when(F.col("_r") & F.col("_c"), "both").when(F.col("_r"), "region").otherwise("country")
    return both.select("name", source.alias("source"), fold_name("name").alias("folded"))


def country_lookup(charts: DataFrame, countries: DataFrame) -> DataFrame:
    """Each region with every country row whose folded common name equals
    the folded region, and the region's entry count."""
    vols = region_volumes(charts).withColumn("_key", folded_key("region"))
    dim = broadcast_if_small(country_keys(countries))
    return vols.join(dim, "_key").select("region", "country_common", "iso3", "entries")


def unmatched_regions(charts: DataFrame, countries: DataFrame) -> DataFrame:
    """Regions that match no country after folding, with their volume."""
    vols = region_volumes(charts).withColumn("folded", folded_key("region"))
    dim = broadcast_if_small(country_keys(countries).select(F.col("_key").alias("folded")).distinct())
    return vols.join(dim, "folded", "left_anti").select("region", "folded", "entries", "streams")


def ambiguous_country_keys(charts: DataFrame, countries: DataFrame) -> DataFrame:
    """Folded keys shared by several country rows, their iso3 codes and the
    chart regions that fold to them."""
    keys = country_keys(countries).groupBy("_key").agg(
        F.count(F.lit(1)).alias("countries"), F.sort_array(F.collect_list("iso3")).alias("iso3_codes")
    ).filter(F.col("countries") >= 2)
    regions = (
        charts.select("region").filter(F.col("region").isNotNull()).distinct()
        .withColumn("_key", folded_key("region"))
    )
    matched = regions.join(broadcast_if_small(keys.select("_key")), "_key").groupBy("_key").agg(
        F.sort_array(F.collect_set("region")).alias("regions")
    )
    out = keys.join(matched, "_key", "left")
    return out.select(
        F.col("_key").alias("folded"), "countries", "iso3_codes",
        F.coalesce(F.col("regions"), F.array().cast("array<string>")).alias("regions"),
    )


# Reference SQL (DuckDB) of the country matching reports.


def _fold(x: str) -> str:
    return _FOLD.format(x=x)


FOLD_REGION_NAMES_SQL = f"""
WITH r AS (SELECT DISTINCT region AS name FROM chart_entries WHERE region IS NOT NULL),
c AS (SELECT DISTINCT country_common AS name FROM countries WHERE country_common IS NOT NULL)
SELECT coalesce(r.name, c.name) AS name,
       CASE WHEN r.name IS NOT NULL AND c.name IS NOT NULL THEN 'both' WHEN r.name IS NOT NULL THEN 'region' ELSE 'country' END AS source,
       {_fold('coalesce(r.name, c.name)')} AS folded
FROM r FULL JOIN c ON r.name = c.name"""

COUNTRY_LOOKUP_SQL = f"""
WITH v AS (SELECT region, count(*) AS entries FROM chart_entries WHERE region IS NOT NULL GROUP BY region)
SELECT v.region, c.country_common, c.iso3, v.entries
FROM v JOIN countries c ON {_fold('v.region')} = {_fold('c.country_common')}"""

UNMATCHED_REGIONS_SQL = f"""
WITH v AS (SELECT region, count(*) AS entries, CAST(sum(streams) AS BIGINT) AS streams
           FROM chart_entries WHERE region IS NOT NULL GROUP BY region),
k AS (SELECT DISTINCT {_fold('country_common')} AS folded FROM countries WHERE country_common IS NOT NULL)
SELECT region, {_fold('region')} AS folded, entries, streams FROM v
WHERE {_fold('region')} NOT IN (SELECT folded FROM k)"""

AMBIGUOUS_COUNTRY_KEYS_SQL = f"""
WITH k AS (SELECT {_fold('country_common')} AS folded, iso3 FROM countries WHERE country_common IS NOT NULL),
g AS (SELECT folded, count(*) AS countries, list_sort(list(iso3)) AS iso3_codes FROM k GROUP BY folded HAVING count(*) >= 2),
r AS (SELECT DISTINCT region, {_fold('region')} AS folded FROM chart_entries WHERE region IS NOT NULL),
rg AS (SELECT folded, list_sort(list(region)) AS regions FROM r GROUP BY folded)
SELECT g.folded, g.countries, g.iso3_codes, coalesce(rg.regions, []::VARCHAR[]) AS regions
FROM g LEFT JOIN rg ON g.folded = rg.folded"""
