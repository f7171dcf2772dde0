"""Column expressions for text, dates, URLs, paths, JSON and HTML."""
