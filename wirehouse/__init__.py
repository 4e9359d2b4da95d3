"""Wirehouse: ingest, store, enrich, serve and maintain streams of news articles on Spark."""

__version__ = "0.1.0"
