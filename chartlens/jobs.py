"""Runnable jobs: each takes a session and the folder holding the chart
tables (``chart_entries``, ``chart_raw``, ``chart_feed``, ``countries`` as
Parquet) and returns the job's result as a DataFrame.

Jobs that write (ingest, reports, feed loading) put their output below the
shared checkpoint folder of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from chartlens import __version__
from chartlens.functions.folding import register_fold_function
from chartlens.plans import chart_stats, clusters, countries as country_plans, hits, model, quality, success, taste, trends
from chartlens.operators.profiles import title_profiles, title_rollup as _title_rollup
from chartlens.schema import AUDIO_FEATURES, CLUSTER_FEATURES, HIT_FEATURES
from chartlens.session import fresh_path, work_path
from chartlens.sources import tables
from chartlens.sources.ingest import cast_failures, ingest_charts as _ingest, typed_charts, write_by_year

# Cluster counts of the two clusterings: fine-grained taste clusters for the
# country maps, five broad clusters for the hit profiles.
TASTE_CLUSTERS = 10000
HIT_CLUSTERS = 5


def _charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.chart_entries(spark, data_dir)


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.countries(spark, data_dir)


def _fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.fixed_title_assignment(_charts(spark, data_dir))


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable output folder for job ``name`` on the tables of ``data_dir``,
    below the shared checkpoint folder. The library version is part of the
    name, so a stream never resumes from a checkpoint whose state layout an
    older version wrote."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, "chartlens", f"{name}-{tag}-v{__version__}")


# Regional trends and derived layers


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled mean audio feature of each country's top 100 entries, per feature and year."""
    return trends.regional_trends(_charts(spark, data_dir), _countries(spark, data_dir))


def trend_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend scores as map layers: one value per feature, year and country code."""
    return trends.trend_map_layer(regional_trends(spark, data_dir), _countries(spark, data_dir))


def yoy_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trend score next to the same country's score of the previous year."""
    return trends.yoy_trend_change(regional_trends(spark, data_dir))


def country_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and feature, the yearly slope of the trend score."""
    return trends.country_trend_slopes(regional_trends(spark, data_dir))


def country_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per country and year: country details and every trend score."""
    return trends.country_trend_report(regional_trends(spark, data_dir), _countries(spark, data_dir))


def region_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and stream-weighted feature means per region and year over all entries."""
    return trends.region_feature_means(_charts(spark, data_dir))


def top_entries_per_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-streamed entries of every region in every year."""
    return trends.top_entries_per_region_year(_charts(spark, data_dir))


# Title roll-ups and success curves


def title_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: entries, total streams and the mean of every audio feature."""
    return _title_rollup(_charts(spark, data_dir), AUDIO_FEATURES)


def title_profiles_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: the min-max scaled mean features that place it for clustering."""
    return title_profiles(_charts(spark, data_dir), CLUSTER_FEATURES)


def success_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total streams at each exact title-level mean value of each trend feature."""
    return success.success_curves(_charts(spark, data_dir))


def success_curves_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success curves on fixed-width bins of the title-level mean value."""
    return success.success_curves_binned(_charts(spark, data_dir))


def feature_stream_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and feature: correlation of title means with log total streams."""
    return chart_stats.feature_stream_correlation(_charts(spark, data_dir), AUDIO_FEATURES)


# Clusters


def cluster_titles(spark: SparkSession, data_dir: str, k: int = TASTE_CLUSTERS) -> DataFrame:
    """One (title, prediction) row per title; prints the fit's
    squared-Euclidean silhouette and cluster count."""
    assignment, quality_row = clusters.cluster_titles(_charts(spark, data_dir), k)
    q = quality_row.first()
    print(f"k-means with k = {k}: {q['clusters']} clusters, silhouette {q['silhouette']}")
    return assignment


def cluster_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(k, clusters, silhouette) of the two title clusterings the analyses
    use: the fine taste clusters and the five hit clusters."""
    from pyspark.sql import functions as F

    charts = _charts(spark, data_dir)
    profiles = clusters.scaled_profiles(charts)
    out = None
    for k in (TASTE_CLUSTERS, HIT_CLUSTERS):
        _, quality_row = clusters.cluster_titles(charts, k, profiles=profiles)
        row = quality_row.select(F.lit(k).cast("int").alias("k"), "clusters", "silhouette")
        out = row if out is None else out.unionByName(row)
    return out


def regional_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant taste cluster (k-means, k = 10000) per country and year."""
    charts = _charts(spark, data_dir)
    return clusters.dominant_clusters(charts, _countries(spark, data_dir), clusters.label_titles(charts, TASTE_CLUSTERS))


def hit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly median and band of per-cluster feature means from a five-cluster fit."""
    charts = _charts(spark, data_dir)
    return hits.hit_profiles(charts, clusters.label_titles(charts, HIT_CLUSTERS))


def label_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the five-cluster model of the chart table's titles and labels the
    titles of the raw rows with it."""
    charts = _charts(spark, data_dir)
    path = fresh_path(spark, "chartlens/title-model")
    clusters.save_title_model(charts, HIT_CLUSTERS, path)
    return clusters.label_new_titles(typed_charts(tables.chart_raw(spark, data_dir)), charts, path)


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and cluster count of title clusterings for k from 2 to 10."""
    return clusters.kmeans_k_sweep(_charts(spark, data_dir))


def dominant_cluster_given_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant cluster per country and year for the fixed title assignment."""
    charts = _charts(spark, data_dir)
    return clusters.dominant_clusters(charts, _countries(spark, data_dir), _fixed(spark, data_dir))


def cluster_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant clusters as a categorical map layer per year and country code."""
    return clusters.cluster_map_layer(dominant_cluster_given_assignment(spark, data_dir), _countries(spark, data_dir))


def cluster_stream_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's share of every region's top-100 streams per year."""
    return clusters.cluster_stream_shares(_charts(spark, data_dir), _fixed(spark, data_dir))


def cluster_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, entries and streams per cluster, and the interval count n."""
    return clusters.cluster_size_summary(_charts(spark, data_dir), _fixed(spark, data_dir))


def cluster_year_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and cluster: streams, entries and mean of each hit feature."""
    return clusters.cluster_year_profiles(_charts(spark, data_dir), _fixed(spark, data_dir), HIT_FEATURES)


def hit_profiles_given_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit profiles for the fixed title assignment."""
    return hits.hit_profiles(_charts(spark, data_dir), _fixed(spark, data_dir))


def hit_interval_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances from the median to each bound of the hit band, for error bars."""
    return hits.hit_interval_offsets(hit_profiles_given_assignment(spark, data_dir))


def silhouette_given_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the fixed title assignment in scaled feature space."""
    return clusters.silhouette_of_assignment(_charts(spark, data_dir), _fixed(spark, data_dir))


def nearest_centroid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's nearest centre of the fixed assignment's clusters."""
    return clusters.nearest_centroid_assign(_charts(spark, data_dir), _fixed(spark, data_dir))


# Chart statistics


def streams_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, streams and distinct titles per region, year and chart."""
    return chart_stats.streams_by_region_year(_charts(spark, data_dir))


def streams_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream totals with subtotals per region, year and chart."""
    return chart_stats.streams_rollup(_charts(spark, data_dir))


def region_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per region with its streams in each year as columns."""
    return chart_stats.region_year_pivot(_charts(spark, data_dir))


def title_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each title charted per year: regions, entries, streams, days."""
    return chart_stats.title_spread(_charts(spark, data_dir))


def explicit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of known streams that come from explicit tracks, per region and year."""
    return chart_stats.explicit_share(_charts(spark, data_dir))


def artist_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams per credited artist and year, splitting multi-artist credits."""
    return chart_stats.artist_streams(_charts(spark, data_dir))


def days_on_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track and region chart: days charted, first and last day, peak."""
    return chart_stats.days_on_chart(_charts(spark, data_dir))


def longest_chart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive chart days per track and region chart."""
    return chart_stats.longest_chart_run(_charts(spark, data_dir))


def debut_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a track's release to its first chart day."""
    return chart_stats.debut_lag(_charts(spark, data_dir))


def market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest and most markets each track is listed in."""
    return chart_stats.market_counts(_charts(spark, data_dir))


def market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market code: tracks, entries and streams, linked to the country table."""
    return chart_stats.market_reach(_charts(spark, data_dir), _countries(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several tracks, which merge songs keyed by title."""
    return chart_stats.title_collisions(_charts(spark, data_dir))


def release_year_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median audio features of charted tracks by release year."""
    return chart_stats.release_year_profiles(_charts(spark, data_dir), AUDIO_FEATURES)


def yearly_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and standard deviation of each hit feature per year."""
    return chart_stats.yearly_feature_medians(_charts(spark, data_dir), HIT_FEATURES)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five chart entries by id, as a sample."""
    return chart_stats.preview_rows(_charts(spark, data_dir))


# Data quality


def chart_day_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every chart day: entries, distinct ranks, full or not."""
    return quality.chart_day_sizes(_charts(spark, data_dir))


def chart_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a chart between each region chart's first and last day."""
    return quality.chart_gaps(_charts(spark, data_dir))


def duplicate_entry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry ids with several rows and how many distinct rows share them."""
    return quality.duplicate_entry_ids(_charts(spark, data_dir))


def dedupe_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the deduplicated chart table and returns it read back."""
    path = f"{output_dir(spark, data_dir, 'deduped')}/chart_entries"
    quality.dedupe_entries(_charts(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rank_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose rank disagrees with their position by streams."""
    return quality.rank_consistency(_charts(spark, data_dir))


def trend_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's movement recomputed from the previous day's chart."""
    return quality.trend_recompute(_charts(spark, data_dir))


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and zero count of every numeric column."""
    return quality.feature_bounds(_charts(spark, data_dir))


def feature_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each feature's documented display range."""
    return quality.feature_range_violations(_charts(spark, data_dir))


def feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label and range of every chart column."""
    return quality.feature_labels(_charts(spark, data_dir))


# Countries


def fold_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded matching key of every region and country name; SQL of the
    session can then call the same folding as ``fold_name``."""
    register_fold_function(spark)
    return country_plans.fold_region_names(_charts(spark, data_dir), _countries(spark, data_dir))


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region with the countries whose folded names match it."""
    return country_plans.country_lookup(_charts(spark, data_dir), _countries(spark, data_dir))


def unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions that match no country, with their volume."""
    return country_plans.unmatched_regions(_charts(spark, data_dir), _countries(spark, data_dir))


def ambiguous_country_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded keys shared by several countries, with the regions using them."""
    return country_plans.ambiguous_country_keys(_charts(spark, data_dir), _countries(spark, data_dir))


# Taste similarity and sketches


def country_taste_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 title overlap (shared, Jaccard) of every region pair per year."""
    return taste.country_taste_similarity(_charts(spark, data_dir))


def taste_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of regions linked by similar top-100 taste, per year."""
    return taste.taste_components(_charts(spark, data_dir))


def global_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each region's top-100 streams going to titles in the global top 100."""
    return taste.global_overlap(_charts(spark, data_dir))


def taste_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated track overlap of every region pair per year (theta sketches)."""
    return taste.taste_similarity_approx(_charts(spark, data_dir))


def distinct_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tracks per region and year (HyperLogLog)."""
    return taste.distinct_tracks_approx(_charts(spark, data_dir))


def streams_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate stream percentiles per region and year."""
    return taste.streams_quantiles_approx(_charts(spark, data_dir))


def heavy_hitter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carrying at least 0.1% of a year's streams."""
    return taste.heavy_hitter_titles(_charts(spark, data_dir))


# Ingest


def _ingest_run(spark: SparkSession, data_dir: str, name: str, with_quarantine: bool = True):
    """One ingest run; it replaces the tables of the last run of job ``name``."""
    out = output_dir(spark, data_dir, name)
    quarantine_path = f"{out}/quarantine" if with_quarantine else None
    return _ingest(tables.chart_raw(spark, data_dir), f"{out}/chart_entries", quarantine_path)


def ingest_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converts chart_raw, overwrites the typed table, prints row counts and
    sample rows, and returns the table read back."""
    return _ingest_run(spark, data_dir, "ingest", with_quarantine=False).table


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, written, dropped and repeated row counts of an ingest run,
    counted after reading the written table back."""
    return _ingest_run(spark, data_dir, "ingest_audit").audit


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows an ingest run drops, written beside the typed table with
    the reason (missing, unparsable or zero streams)."""
    return _ingest_run(spark, data_dir, "ingest_quarantine").quarantine


def chart_table_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the chart table partitioned by calendar year, so that a yearly
    analysis reads only the files of its years, and returns it read back."""
    return write_by_year(_charts(spark, data_dir), f"{output_dir(spark, data_dir, 'by_year')}/chart_entries")


def success_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of log title streams on audio features, features ranked."""
    return model.success_feature_model(_charts(spark, data_dir))


def raw_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: missing values, failed conversions and NaN values."""
    return cast_failures(tables.chart_raw(spark, data_dir))


