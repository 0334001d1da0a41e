"""Readers for tables, files, archives, databases and stored API responses."""
