"""Column-level helpers for SQL expressions, text cleaning, URLs and HTML."""
