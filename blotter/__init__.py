"""blotter: Spark-native cleaning, reporting and modelling of police incident reports.

The library works on incident feeds that carry an offense code, a place and a time.
Every job is a function from Spark DataFrames (or a data folder) to a DataFrame, so it
runs unchanged on a laptop in local mode or on a cluster reading the full feed.
"""

__version__ = "0.1.0"
