SELECT *, NULL::VARCHAR AS error FROM ${archive_files}
