"""Readers and writers: crawl tables, CSV exports, stored pages, dictionaries."""
