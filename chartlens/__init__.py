"""chartlens: Spark-native analytics over daily music-chart data.

The library turns raw chart CSV into typed Parquet and answers questions about
chart entries (what each country listens to, which songs cluster together,
which audio features draw plays) with plain DataFrame transformations that
Catalyst can optimise and that scale with the cluster.
"""

__version__ = "0.2.1"
