"""Readers for tables, folders of files, and the site itself."""
