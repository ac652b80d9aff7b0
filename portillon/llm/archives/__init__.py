"""Web archives: WARC records packaged with their indexes in ZIP files."""
