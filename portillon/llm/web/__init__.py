"""URL filtering and main text extraction for crawled pages."""
