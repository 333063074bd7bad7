"""Column names, types and feature lists of the chart tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of the typed chart table, in table order, with their types.
CHART_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("rank", T.LongType()),
    ("date", T.DateType()),
    ("artist", T.StringType()),
    ("url", T.StringType()),
    ("region", T.StringType()),
    ("chart", T.StringType()),
    ("trend", T.StringType()),
    ("streams", T.LongType()),
    ("track_id", T.StringType()),
    ("album", T.StringType()),
    ("popularity", T.DoubleType()),
    ("duration_ms", T.DoubleType()),
    ("explicit", T.BooleanType()),
    ("release_date", T.DateType()),
    ("available_markets", T.StringType()),
    ("af_danceability", T.DoubleType()),
    ("af_energy", T.DoubleType()),
    ("af_key", T.DoubleType()),
    ("af_loudness", T.DoubleType()),
    ("af_mode", T.BooleanType()),
    ("af_speechiness", T.DoubleType()),
    ("af_acousticness", T.DoubleType()),
    ("af_instrumentalness", T.DoubleType()),
    ("af_liveness", T.DoubleType()),
    ("af_valence", T.DoubleType()),
    ("af_tempo", T.DoubleType()),
    ("af_time_signature", T.DoubleType()),
]

CHART_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CHART_COLUMNS])
CHART_COLUMN_NAMES = [n for n, _ in CHART_COLUMNS]

# Features averaged per country for the trend maps and per title for the success curves.
TREND_FEATURES = [
    "af_danceability", "af_energy", "af_key", "af_loudness", "af_speechiness",
    "af_acousticness", "af_valence", "duration_ms", "af_liveness", "af_tempo",
]

# Features that place a title in the k-means feature space.
CLUSTER_FEATURES = [
    "af_danceability", "af_energy", "af_key", "af_loudness", "af_speechiness",
    "af_acousticness", "af_valence", "af_instrumentalness", "af_tempo", "af_time_signature",
]

# Features summarised in the yearly hit profiles.
HIT_FEATURES = [
    "af_danceability", "af_energy", "af_key", "af_loudness", "af_speechiness",
    "af_acousticness", "af_valence", "duration_ms", "af_instrumentalness", "af_time_signature",
]

# Every numeric audio feature of a track.
AUDIO_FEATURES = [
    "duration_ms", "af_danceability", "af_energy", "af_key", "af_loudness", "af_speechiness",
    "af_acousticness", "af_instrumentalness", "af_liveness", "af_valence", "af_tempo",
    "af_time_signature",
]

# Calendar years the yearly analyses cover by default.
FIRST_YEAR = 2017
LAST_YEAR = 2021

# Chart entries kept per region and year by the top-N analyses.
TOP_N = 100

# Columns of the delivery feed.
FEED_COLUMNS = [
    "entry_id", "delivery_id", "received_at", "chart_date", "region", "chart", "rank",
    "title", "artist", "track_id", "streams", "af_danceability", "af_energy",
    "af_valence", "af_tempo",
]
