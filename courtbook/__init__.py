"""courtbook: a Spark-native toolkit for turning scraped basketball pages into
reviewed tables and statistics.

It plans and caches page fetches, extracts rows from HTML, holds rows in a
staging table where they can be replaced or deleted by predicate, promotes them
to production, computes player and team statistics in batch and as streams,
and mines the scrapers' own source files for symbols and summaries.
"""

__version__ = "0.1.0"
