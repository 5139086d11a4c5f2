"""Extraction of links, search results, charts and catalogs from stored web pages."""
