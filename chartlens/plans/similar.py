"""Songs that sound alike, for playlists and recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.nearest import nearest_points
from chartlens.operators.profiles import title_profiles
from chartlens.schema import CLUSTER_FEATURES
from chartlens.session import cut_lineage
from chartlens.sources import tables

NEIGHBOURS = 10


def songs_alike(charts: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """(title, position, neighbour, distance): the ``n`` songs that sound most like each song, nearest first.

    A song is a title. Its place is given by its mean features over all entries, each scaled to 0 to 1 across songs, and
    songs are compared by the Euclidean distance of their places. Entries without a title, and those with 0 in every
    feature, are left out. No song is its own neighbour.
    """
    any_feature = reduce(lambda a, b: a | b, [F.col(f) != 0 for f in CLUSTER_FEATURES])
    profiles = title_profiles(charts.filter(F.col("title").isNotNull() & any_feature), CLUSTER_FEATURES)
    songs = cut_lineage(profiles.dropna().select(
        F.monotonically_increasing_id().alias("id"), "title", F.array(*CLUSTER_FEATURES).alias("point")))
    names = songs.select("id", "title")
    found = nearest_points(songs.select("id", "point"), n).join(names, "id")
    others = names.select(F.col("id").alias("neighbour"), F.col("title").alias("_other"))
    return found.join(others, "neighbour").select("title", "position", F.col("_other").alias("neighbour"), "distance")


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every song, the ten songs that sound most like it by their audio features."""
    return songs_alike(tables.chart_entries(spark, data_dir))
