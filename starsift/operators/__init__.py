"""``DataFrame -> DataFrame`` transformations for use with ``DataFrame.transform``.

Enrichment operators add columns and preserve the existing ones. No operator writes output or fetches reviews.
"""
