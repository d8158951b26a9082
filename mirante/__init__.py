"""Spark jobs that turn daily captures of a video platform's trending feed, watch pages and
channel pages into typed, layered tables (bronze, silver, gold) and the reports built on them."""

__version__ = "0.1.0"
