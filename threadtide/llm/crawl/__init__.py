"""Web crawl processing: WARC archives and URL rules."""
