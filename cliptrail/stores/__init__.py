"""List, read and write files from Spark tasks, on any store the session can access.

Spark's built-in scans collect listings on the driver, ignore names that start with a dot or an
underscore, skip empty files and load each file fully into memory, and its writers generate their
own file names. Each of these rules them out for jobs that inventory, archive and mirror raw files.
"""
