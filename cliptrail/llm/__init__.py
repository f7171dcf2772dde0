"""Operators that turn a text corpus into training data for language models.

Each operator reads only the columns it specifies, so other columns may have any name. Empty input
produces an empty result. Intermediate tables are written to `spark.checkpoint.dir`, so they
survive executor loss. Nothing else in the library imports this package.
"""
