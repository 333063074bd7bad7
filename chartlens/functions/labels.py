"""Display labels and display ranges of the chart columns, for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the chart columns whose label is not just the
# capitalised column name.
COLUMN_LABELS = {
    "id": "Identifier",
    "url": "URL",
    "chart": "Category",
    "streams": "Listening count",
    "track_id": "Track identifier",
    "duration_ms": "Duration",
    "explicit": "Explicit content",
    "release_date": "Release date",
    "available_markets": "Available markets",
    "af_danceability": "Danceability",
    "af_energy": "Energy",
    "af_key": "Key",
    "af_loudness": "Loudness",
    "af_mode": "Mode (major / minor)",
    "af_speechiness": "Speechiness",
    "af_acousticness": "Acousticness",
    "af_instrumentalness": "Instrumentalness",
    "af_liveness": "Live audience",
    "af_valence": "Valence",
    "af_tempo": "Tempo",
    "af_time_signature": "Time signature",
}

# Documented display ranges (lo, hi) of the numeric columns; other audio
# features (af_*) range from 0 to 1.
COLUMN_RANGES = {
    "duration_ms": (0.0, 600000.0),
    "af_key": (0.0, 11.0),
    "af_loudness": (-60.0, 3.0),
    "af_tempo": (0.0, 240.0),
    "af_time_signature": (0.0, 5.0),
}


def label_of(name: str) -> str:
    """Display label of a column."""
    return COLUMN_LABELS.get(name, name[:1].upper() + name[1:])


def range_of(name: str) -> tuple[float | None, float | None]:
    """Display range of a column, or (None, None) when it has none."""
    if name in COLUMN_RANGES:
        return COLUMN_RANGES[name]
    if name.startswith("af_"):
        return (0.0, 1.0)
    return (None, None)


def label_column(field: Column | str) -> Column:
    """Column expression: the display label of a column name."""
    c = F.col(field) if isinstance(field, str) else field
    pairs = []
    for k, v in COLUMN_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    fallback = F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 20))
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), fallback)


def caption_column(field: Column | str) -> Column:
    """Column expression: a report caption, the display label followed by
    the display range when the column has one, e.g. ``Loudness (-60 to 3)``."""
    c = F.col(field) if isinstance(field, str) else field
    ranges = []
    for name in COLUMN_RANGES:
        lo, hi = COLUMN_RANGES[name]
        ranges += [F.lit(name), F.lit(f"{lo:g} to {hi:g}")]
    known = F.try_element_at(F.create_map(*ranges), c)
    unit = F.when(c.startswith("af_"), F.lit("0 to 1"))
    span = F.coalesce(known, unit)
    label = label_column(c)
    return F.when(span.isNull(), label).otherwise(F.format_string("%s (%s)", label, span))
