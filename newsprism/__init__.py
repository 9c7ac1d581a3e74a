"""Enrichment of crawled news articles as Spark jobs."""
